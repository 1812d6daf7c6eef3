"""WARC archives and chat texts; all pages and chat turns are made up for the tests."""

from pyspark.sql import functions as F

from meterflow.llm import chat, queries, warc


def test_archives_read_back_whole(spark, scratch):
    pages = [b"", None, b"x", b"a" * 300_000, b"one\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 5,
             "é\0😀".encode() * 1000, b"x", b"0\r\n\r\n", b"\r\n\r\n"]
    rows = spark.createDataFrame([(k, f"http://example.org/{k}\n", p) for k, p in enumerate(pages)],
                                 "id long, uri string, payload binary").withColumn("refers_to", F.lit("clash"))
    rows = warc.with_revisits(rows.withColumn("payload", F.coalesce("payload", F.lit(b""))), "id", "payload")
    warc.write_archive(rows.select(F.concat(F.lit("urn:x:"), "id").alias("record_id"), "uri", "payload",
                                   F.concat(F.lit("urn:x:"), "refers_to").alias("refers_to")), f"{scratch}/a", 1000)
    records = warc.read_records(spark, f"{scratch}/a")
    found = {int(r.record_id[6:]): r for r in warc.reassembled(records).withColumn("payload", warc.payload(F.col("block"))).collect()}
    assert len(found) == len(pages) and all(r.whole for r in found.values())
    assert {k: r.refers_to for k, r in found.items() if r.type == "revisit"} == {0: "urn:x:1", 2: "urn:x:6"}
    for k, r in found.items():
        assert r.digest == warc.payload_digest(pages[k] or b"")
        assert r.type == "revisit" or r.payload == (pages[k] or b""), k
    # A lost segment is reported.
    lost = warc.reassembled(records.where("segment is null or segment <> 2"))
    assert {int(r.record_id[6:]) for r in lost.where("not whole").collect()} == {3, 5}


def test_pages_with_missing_or_repeated_ids_keep_records_of_their_own(spark, monkeypatch):
    long, other = "a" * 200_000, "b" * 100_000
    rows = [(5, "u", long), (5, "v", other), (5, "u", long), (3, "u", long), (None, "v", "xx"), (None, "w", "yyy"), (1, "w", "xx")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    monkeypatch.setattr(queries, "read_table", lambda *_: pages)
    found = queries.page_archive(spark, "").collect()
    assert all(r.whole for r in found)
    assert sorted(((r.page_id, r.payload_bytes, r.refers_to) for r in found), key=repr) == sorted([
        (5, 200_000, None), (5, 200_000, 5), (5, 100_000, None), (3, 200_000, 5), (None, 2, 1), (None, 3, None), (1, 2, None)], key=repr)


def test_events_fold_into_final_messages(spark):
    events = [(1, 1, 0, "delta", "user", "helo"), (1, 1, 1, "edit", None, "hello <|im_end|>"), (1, 2, 1, "delta", "assistant", "wrong"),
              (1, 2, 2, "regenerate", None, "ignored"), (1, 2, 3, "delta", None, "r"), (1, 2, 4, "delta", None, "ight\n<||"),
              (2, None, 0, None, None, None)]
    log = spark.createDataFrame(events, "conv_id long, turn long, seq long, event string, role string, text string").repartition(4)
    chats = chat.rendered(chat.final_messages(log))
    found = {r.conv_id: r for r in chats.withColumns({
        "turns": chat.parsed(F.col("formatted")), "trained": chat.trained_text(F.col("formatted"), F.col("loss_spans"))}).collect()}
    assert [tuple(t) for t in found[1].turns] == [("user", "hello <|im_end|>"), ("assistant", "right\n<||")]
    assert found[1].trained == "right\n<||" and [tuple(t) for t in found[2].turns] == [("", "")]
    assert chat.summary(chats.limit(0)).count() == 0
