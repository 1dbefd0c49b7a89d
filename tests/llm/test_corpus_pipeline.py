"""The whole corpus pipeline on odd rows. All texts, labels and secrets are made up."""

from __future__ import annotations

import os
import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, n_dropped string, digest string, row string"


def _prose(seed, n=80):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdeinorst", k=pick.randint(2, 7))) for _ in range(n))


def test_pipeline(spark, tmp_path):
    from tokenizers import Tokenizer
    texts = {k: _prose(k) + (" you vilebag" if k % 4 == 1 else "") for k in range(600)}
    near = _prose(1000).split()
    texts |= {700: "menu\n" + _prose(700), 702: "menu\n" + _prose(702), 704: "menu\r\n" + _prose(704), 706: None, 708: "",
              710: " ".join(near), 712: " ".join([*near, "more"]), 714: "login password=hunter2222 " + _prose(714), 716: _prose(716, 60_000)}
    rows = [(k, t, None, "site" if k in (700, 702, 704) else f"s{k}", len(t or ""), "a", "b", "c", "d") for k, t in texts.items()]
    spark.createDataFrame(rows + rows[-2:], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, int(k % 4 == 1)) for k in range(600)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    pieces = corpus_pipeline.run(spark, str(tmp_path)).toPandas().sort_values(["doc_id", "piece"])
    library = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    found = {}
    for k, own in pieces.groupby("doc_id"):
        ids = [i for part in own.ids for i in part]
        assert ids[-1] == 0 and len(ids) == own.length.sum()
        found[k] = library.decode(ids[:-1])
    kept = {k: t or "" for k, t in texts.items() if k % 4 != 1 and k != 712}
    kept |= {k: _prose(k) for k in (700, 702, 704)} | {714: "login [SECRET] " + _prose(714)}
    assert found == kept

    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == (own.length.cumsum() - own.length).tolist() and own.length.sum() <= 2048


def test_stages_keep_the_columns_of_their_input(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame([(1, "a b", None, None, 3, "a", "b", "c", "d"), (None, None, None, None, None, None, None, None, None)], SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, str(tmp_path))
        assert found.columns == docs.columns
        assert sorted(map(str, found.collect())) == sorted(map(str, docs.collect()))
