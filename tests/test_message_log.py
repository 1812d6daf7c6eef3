"""One stream over the logs of many meters; all messages are made up for the tests."""

import datetime as dt

from meterflow.sources import message_log

AT = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def test_each_message_is_read_once_and_a_restart_goes_on(spark, scratch):
    def append(number, rows):
        table = spark.createDataFrame([(m, n, AT, f"{m} {n}") for m, n in rows],
                                      "source_meter_id string, event_seq long, arrival_ts timestamp, body string")
        message_log.append_messages(table, f"{scratch}/logs", number)

    def run(sources):
        found = []
        stream = message_log.read_logs(spark, f"{scratch}/logs", sources)
        query = stream.writeStream.foreachBatch(lambda batch, _: found.extend(map(tuple, batch.collect()))).option(
            "checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start()
        query.awaitTermination()
        return sorted(found)

    append(1, [("A", 1), ("A", 2), ("b/ è", 3), ("other", 4)])
    both = [("A", "g1"), ("b/ è", "g2")]
    assert run(both) == [("A", "g1", 1, AT.replace(tzinfo=None), "A 1"), ("A", "g1", 2, AT.replace(tzinfo=None), "A 2"),
                         ("b/ è", "g2", 3, AT.replace(tzinfo=None), "b/ è 3")]
    append(2, [("A", 5)])
    append(3, [("b/ è", 6), ("A", 7)])
    assert [(row[0], row[2]) for row in run(both)] == [("A", 5), ("A", 7), ("b/ è", 6)]
    assert run(both) == []
    append(4, [("other", 8)])
    assert [(row[0], row[2]) for row in run([*both, ("other", "g3")])] == [("other", 4), ("other", 8)]
