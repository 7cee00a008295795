"""Build small input tables in a folder, in the layout the jobs read."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "feeds": pa.schema([("feed", pa.string()), ("url", pa.string()), ("source_name", pa.string()),
                        ("layout", pa.string()), ("skip_rows", pa.int32()), ("bucket", pa.string()),
                        ("added_at", pa.timestamp("us"))]),
    "fetch_log": pa.schema([("fetch_id", pa.int64()), ("feed", pa.string()), ("dt", pa.date32()),
                            ("url", pa.string()), ("status", pa.int32()), ("error", pa.string()),
                            ("fetched_at", pa.timestamp("us")), ("run_id", pa.string())]),
    "feed_lines": pa.schema([("fetch_id", pa.int64()), ("feed", pa.string()), ("dt", pa.date32()),
                             ("line_no", pa.int64()), ("value", pa.string())]),
    "check_state": pa.schema([("commit_seq", pa.int64()), ("feed", pa.string()), ("fingerprint", pa.string()),
                              ("scope", pa.string()), ("dt", pa.date32()), ("run_id", pa.string()),
                              ("committed_at", pa.timestamp("us"))]),
    "publish_requests": pa.schema([("request_id", pa.int64()), ("feed", pa.string()), ("dt", pa.date32()),
                                   ("run_id", pa.string()), ("bucket", pa.string()), ("layout", pa.string()),
                                   ("paths", pa.list_(pa.string()))]),
    "publish_files": pa.schema([("path", pa.string()), ("length", pa.int64()),
                                ("modified_at", pa.timestamp("us")), ("content", pa.binary())]),
    "publish_faults": pa.schema([("fault_id", pa.int64()), ("feed", pa.string()), ("dt", pa.date32()), ("accepted", pa.int32()),
                                 ("error", pa.string()), ("failed_at", pa.timestamp("us"))]),
}


class TableBuilder:
    """Collects feeds, attempts with bodies, state rows and publish inputs, then writes them."""

    def __init__(self):
        self.rows = {name: [] for name in SCHEMAS}
        self.next_id = 1

    def feed(self, name, layout="commented", skip_rows=None, source_name="Test Source", bucket="b"):
        self.rows["feeds"].append(dict(feed=name, url=f"https://feeds.example/{name}", source_name=source_name,
                                       layout=layout, skip_rows=skip_rows, bucket=bucket,
                                       added_at=dt.datetime(2025, 1, 1)))

    def attempt(self, feed, day, body=None, status=200, fetched_at=None, run_id=None, error=None,
                fetch_id=None, twice=False):
        fid = fetch_id or self.next_id
        self.next_id = max(self.next_id, fid) + 1
        fetched_at = fetched_at or dt.datetime.combine(day + dt.timedelta(days=1), dt.time(1, 0))
        self.rows["fetch_log"].append(dict(
            fetch_id=fid, feed=feed, dt=day, url=f"https://feeds.example/{feed}", status=status, error=error,
            fetched_at=fetched_at, run_id=run_id or f"scheduled__{day}T00:00:00+00:00"))
        if body is not None:
            for copy in range(2 if twice else 1):
                for i, line in enumerate(body.split("\n"), start=1):
                    self.rows["feed_lines"].append(dict(fetch_id=fid, feed=feed, dt=day, line_no=i, value=line))
        return fid

    def state(self, feed, fingerprint, scope="clean", day=dt.date(2025, 1, 1), seq=None):
        seq = seq or len(self.rows["check_state"]) + 1
        self.rows["check_state"].append(dict(commit_seq=seq, feed=feed, fingerprint=fingerprint, scope=scope,
                                             dt=day, run_id="r", committed_at=dt.datetime(2025, 1, 1)))

    def request(self, rid, feed, day, paths, layout="v3", bucket="b"):
        self.rows["publish_requests"].append(dict(request_id=rid, feed=feed, dt=day, run_id="r", bucket=bucket,
                                                  layout=layout, paths=paths))

    def file(self, path, content: bytes):
        self.rows["publish_files"].append(dict(path=path, length=len(content),
                                               modified_at=dt.datetime(2025, 1, 1), content=content))

    def write(self, folder: str) -> str:
        for name, schema in SCHEMAS.items():
            pq.write_table(pa.Table.from_pylist(self.rows[name], schema=schema), f"{folder}/{name}.parquet")
        return folder
