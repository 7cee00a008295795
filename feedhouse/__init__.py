"""feedhouse: block-list feed ingestion on Spark.

Turns fetched block-list feeds (commented CSV text of ADDRESS,TYPE,DATE
lines) into clean, dated Parquet snapshots: fetch validation and landing,
CSV scanning, normalisation and de-duplication, lineage and record hashes,
change detection against stored checksums, archive and publish with a
manifest, batch and incremental (Structured Streaming) runs, plus the
monitoring and analysis queries a data team runs over the landed feeds.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
