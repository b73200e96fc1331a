"""Models trained on the usage data: predictions, rankings, segments and topics."""
