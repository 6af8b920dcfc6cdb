"""The whole way from documents to sequences.  All texts are made up for the test."""

from collections import Counter, defaultdict

import corpus_pipeline
from shoplens.llm import packing


def test_documents_become_full_sequences(spark, corpus, tmp_path):
    corpus.write.parquet(str(tmp_path / "documents.parquet"))
    # Repetitive text is labelled bad, all other text good.
    corpus.where("doc_id is not null").selectExpr("doc_id", "int(doc_id != 601) as quality", "0 as toxic").distinct().write.parquet(
        str(tmp_path / "labels.parquet")
    )
    cleaned = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:3]:
        cleaned = stage(spark, cleaned, str(tmp_path))
    left = {r.doc_id for r in cleaned.select("doc_id").collect()}
    assert not left & {500, 501, 502, 503, 504, 601}  # too short, or one word again and again
    assert len(left & {*range(200, 205), *range(300, 305)}) == 1  # one of the near copies
    assert left >= set(range(60))

    # The mix leaves out what a source has beyond its target, and repeats others.
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    times = Counter(r.doc_id for r in rows if r.piece == 0)
    assert times.keys() <= left and max(n for i, n in times.items() if i != 7) <= 3  # two texts have the id 7
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 4096


def test_sequences_keep_every_limit(spark):
    parts = spark.createDataFrame(
        [(i, 0, 0, 0, 10 + 37 * i % 900, 0) for i in range(300)] + [(300, 0, 0, 0, 3000, 0)],
        "doc_id long, text_key long, piece int, start long, length long, ids_crc32 long",
    )
    packed = packing.pack_pieces(parts, most_documents=7, most_attention=1_500_000).collect()
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append(r.length)
    assert len(packed) == 301 and [3000] in sequences.values()  # alone, as it exceeds the attention by itself
    others = [s for s in sequences.values() if s != [3000]]
    assert all(len(s) <= 7 and sum(s) <= 4096 and sum(n * n for n in s) <= 1_500_000 for s in others)
    assert max(map(len, others)) == 7 and max(sum(n * n for n in s) for s in others) > 1_200_000
