"""Vector links against brute force, and archives read back."""

import gzip
import hashlib
import os
from pathlib import Path

import numpy as np
import pytest

from ticketlens.llm import vectors, warc


def test_near_vectors(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(12, 16))
    x = np.concatenate([base, base[:6] + rng.normal(size=(6, 16)) * 0.3, base[:3], 5 * base[3:5]]).astype(np.float32)
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(100 + i, v) for i, v in enumerate(odd)]
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    lowest = np.arange(len(x))
    for _ in x:
        lowest = np.array([lowest[row].min() for row in near])
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")).collect()}
    want = {i: (int(near[i].sum()) - 1, int(lowest[i]), bool(lowest[i] == i)) for i in range(len(x))}
    assert got == want | {100 + i: (0, 100 + i, True) for i in range(len(odd))}


def test_archive_round_trip(spark, tmp_path):
    # A made-up payload that looks like records.
    fake = f"x{warc.MAGIC * 2}WARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n{warc.MAGIC}" + "é" * 60
    html = [None, "", warc.MAGIC, fake, fake, "a" * 100, "a" * 100, "a" * 99, "a" * 99]
    pages = spark.createDataFrame([(i, f"u {i}", h, 0) for i, h in enumerate(html)], "page_id bigint, url string, html string, size int")
    warc.write_archive(pages, str(tmp_path / "warc"))
    records = warc.read_archives(spark, str(tmp_path / "warc"))
    got = {r.page_id: r for r in warc.stored_payloads(records).collect()}
    assert len(got) == len(html)
    for i, h in enumerate(html):
        data = (h or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("revisit", i - 1) if i in (4, 6) else ("response", None))
    assert {bytes(r.payload) for r in records.where("page_id = 3").collect()} == {fake.encode()}


@pytest.mark.parametrize("compressed", [True, False])
def test_archives_survive_another_number_of_cores(spark, tmp_path, compressed):
    # Made-up payloads that hold the record magic.
    pages = spark.range(400).selectExpr("id page_id", "'u' url", "concat('page ', id, 'WARC/1.1\\r\\n\\r\\n', repeat('x', 50 + id % 7)) html")
    warc.write_archive(pages.repartition(7), str(tmp_path / "gz"))
    folder = str(tmp_path / "gz")
    if not compressed:
        folder = str(tmp_path / "plain")
        os.mkdir(folder)
        for k, file in enumerate(sorted((tmp_path / "gz").glob("*.gz"))):
            Path(folder, f"{k}.warc").write_bytes(gzip.decompress(file.read_bytes()))
    try:
        spark.conf.set("spark.sql.files.minPartitionNum", "3")
        records = warc.read_archives(spark, folder)
        spark.conf.set("spark.sql.files.minPartitionNum", "11")
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        assert sorted((r.page_id, bytes(r.payload).decode()) for r in records.collect()) == sorted(tuple(r) for r in pages.select("page_id", "html").collect())
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
        spark.conf.unset("spark.sql.files.openCostInBytes")
