"""CSV file discovery in a folder or bucket."""

import hashlib
import re
from collections import defaultdict
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

from searchtrail.storage.files import Files, StoredFile

# Spark writes a large CSV as a ``name.csv`` folder of part files; this matches the part file suffix.
PART_SUFFIX = r"(?<=\.csv)/part-[^/]*$"

# Checksum file names are derived from the data file's name, which fails if it contains a colon.
# RawLocalFileSystem skips checksums; keep it out of Hadoop's cache so other readers don't reuse it.
_WITHOUT_CHECKSUMS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


@dataclass(frozen=True)
class CsvFile:
    """A logical CSV file: either a single file or a folder of part files, each with a header."""

    key: str
    parts: tuple[StoredFile, ...]
    options: tuple[tuple[str, str], ...] = ()
    """Reader options required to open the part files."""

    @property
    def uri(self) -> str:
        """The URI that identifies this file in the ``file`` column of ``read_records``."""
        return re.sub(PART_SUFFIX, "", self.parts[0].uri)

    @property
    def table_name(self) -> str:
        """The raw table that the file is loaded into."""
        return self.key.rpartition("/")[2].replace(".csv", "").lower()

    @property
    def size(self) -> int:
        return sum(part.size for part in self.parts)


def list_csv_files(spark: SparkSession, folder: str, prefix: str = "") -> list[CsvFile]:
    """List files under ``folder`` whose key starts with ``prefix`` and ends in lowercase ``.csv``."""
    parts_by_key = defaultdict(list)
    for file in Files(spark, str(folder)).walk(prefix.rpartition("/")[0]):
        key = re.sub(PART_SUFFIX, "", file.key)
        if key.startswith(prefix) and key.endswith(".csv"):
            parts_by_key[key].append(file)
    return [CsvFile(key, tuple(parts)) for key, parts in sorted(parts_by_key.items())]


def ensure_readable(file: CsvFile) -> CsvFile:
    """Return the file unchanged, or an alias for it if Spark can't read it by its original name.

    Spark skips names that start with an underscore or a dot, and Hadoop fails on names containing a
    colon. The alias is a link in a ViewFs mount table, so tasks read the file in place.
    """
    if not any(
        re.search(r"/([_.][^/]*|[^/]*:[^/]*)\Z", part.path) for part in file.parts
    ):
        return file
    # Hadoop caches mount tables by name, so derive the name from the link targets.
    mount_table = (
        "csv-"
        + hashlib.sha256(" ".join(p.uri for p in file.parts).encode()).hexdigest()[:32]
    )
    parts, options = [], dict(_WITHOUT_CHECKSUMS)
    for index, part in enumerate(file.parts):
        link = f"/linked.csv/part-{index:08d}"
        options[f"fs.viewfs.mounttable.{mount_table}.link.{link}"] = part.uri
        parts.append(
            replace(
                part,
                path=f"viewfs://{mount_table}{link}",
                uri=f"viewfs://{mount_table}{link}",
            )
        )
    return replace(file, parts=tuple(parts), options=tuple(options.items()))


def find_csv_file(spark: SparkSession, path: str) -> list[CsvFile]:
    """Return a list containing the CSV file at ``path``, or an empty list if there is none."""
    folder, _, name = str(path).rpartition("/")
    return [
        file for file in list_csv_files(spark, folder or ".", name) if file.key == name
    ]
