"""Message logs of many meters as one streaming source.

Each meter sends into a log of its own.  ``append_messages`` writes what arrived as a numbered batch,
one folder per meter inside it; the ``message_log`` source reads the logs of any number of meters in
one stream, with a partition and an offset for each.  A message is read once, by the partition of its
meter, and a restart goes on from the offsets in the stream's checkpoint.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

SCHEMA = "source_meter_id string, consumer_group string, event_seq long, arrival_ts timestamp, body string"


def append_messages(messages: DataFrame, folder: str, number: int) -> None:
    """Add ``messages`` (source_meter_id, event_seq, arrival_ts, body) to their meters' logs as batch ``number``.

    Numbers must grow.  A batch can be read once it is complete.
    """
    columns = ["event_seq", F.col("arrival_ts").cast("timestamp"), "body"]
    name = F.hex(F.encode("source_meter_id", "UTF-8")).alias("log")
    (messages.select(*columns, name).repartition("log").write.mode("overwrite").partitionBy("log")
     .parquet(f"{folder}/{number:012d}"))


@dataclass
class LogRange(InputPartition):
    """Batches after ``start`` up to ``end`` of one meter's log."""

    meter_id: str
    group: str
    start: int
    end: int


class LogReader(DataSourceStreamReader):
    def __init__(self, folder: str, sources: list[tuple[str, str]]):
        self.folder, self.sources = folder, sources

    def _batches(self) -> list[int]:
        files, root = pyarrow.fs.FileSystem.from_uri(self.folder)
        found = files.get_file_info(pyarrow.fs.FileSelector(root, allow_not_found=True))
        numbers = [int(info.base_name) for info in found if info.base_name.isdigit()]
        return sorted(n for n in numbers if files.get_file_info(f"{root}/{n:012d}/_SUCCESS").is_file)

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        newest = max(self._batches(), default=-1)
        return {meter: newest for meter, _ in self.sources} if newest >= 0 else {}

    def partitions(self, start: dict, end: dict) -> list[LogRange]:
        """A meter that was configured later starts at the beginning of its log."""
        return [LogRange(meter, group, start.get(meter, -1), end[meter]) for meter, group in self.sources
                if end.get(meter, -1) > start.get(meter, -1)]

    def read(self, partition: LogRange) -> Iterator[pa.RecordBatch]:
        files, root = pyarrow.fs.FileSystem.from_uri(self.folder)
        log = partition.meter_id.encode().hex().upper()
        for number in self._batches():
            if not partition.start < number <= partition.end:
                continue
            selector = pyarrow.fs.FileSelector(f"{root}/{number:012d}/log={log}", allow_not_found=True)
            for info in files.get_file_info(selector):
                if not info.base_name.endswith(".parquet"):
                    continue
                with files.open_input_file(info.path) as file:
                    for rows in pyarrow.parquet.ParquetFile(file).iter_batches(columns=["event_seq", "arrival_ts", "body"]):
                        yield pa.RecordBatch.from_arrays([
                            pa.array([partition.meter_id] * len(rows)), pa.array([partition.group] * len(rows)),
                            rows.column("event_seq"), rows.column("arrival_ts").cast(pa.timestamp("us", "UTC")),
                            rows.column("body")], ["source_meter_id", "consumer_group", "event_seq", "arrival_ts", "body"])


class MessageLog(DataSource):
    """``spark.readStream.format("message_log")`` with the options ``folder`` (a URI) and ``sources`` (JSON)."""

    @classmethod
    def name(cls) -> str:
        return "message_log"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema) -> LogReader:
        return LogReader(self.options["folder"], [tuple(x) for x in json.loads(self.options["sources"])])


def read_logs(spark: SparkSession, folder: str, sources: list[tuple[str, str]]) -> DataFrame:
    """The logs of all ``sources`` (meter id, consumer group) below ``folder`` as one stream."""
    spark.dataSource.register(MessageLog)
    if "://" not in folder and not folder.startswith("file:"):
        folder = f"file://{folder}"
    return spark.readStream.format("message_log").option("folder", folder).option("sources", json.dumps(sources)).load()
