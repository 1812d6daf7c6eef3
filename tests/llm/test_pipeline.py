"""The corpus pipeline's stages on made-up documents."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def prose(n, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


def test_stages_keep_clean_documents_and_their_columns(spark, tmp_path):
    copied, leaked = prose(150, 1), prose(150, 2)
    secret = prose(80, 3) + " password = abcdefghijkl0 " + prose(20, 4)  # not a real password
    rows = [(1, copied), (2, copied + " end"), (3, leaked), (4, secret), (5, "too short"), (6, None), (None, prose(90, 5)),
            (7, prose(90, 6)), (7, prose(90, 6)), (7, prose(90, 7))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {"n_chars": F.length("text").cast("long"), "hits": F.lit("clash"), "component_id": F.lit("clash")})
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    item = " ".join(leaked.split(" ")[30:50])
    spark.createDataFrame([("x", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.columns == [*docs.columns, "token_ids"]
    result = found.collect()
    assert sorted((row.doc_id or 0, row.text) for row in result) == sorted([
        (0, prose(90, 5)), (1, copied), (4, secret.replace("password = abcdefghijkl0", "[SECRET]")),
        (7, prose(90, 6)), (7, prose(90, 7))])
    assert all(row.n_chars == len(row.text) and row.token_ids for row in result)
