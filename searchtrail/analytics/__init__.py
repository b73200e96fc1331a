"""Reports on traffic, queries, keywords, visits, documents and audiences."""
