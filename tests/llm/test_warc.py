import collections
import gzip
import random

from growthlens.llm import warc
from growthlens.session import new_output_dir

DATE = "2025-01-01T00:00:00Z"


def one(i, payload, refers_to=None):
    return warc.record(f"urn:page:{i}", f"http://a.example/{i}", payload, warc.payload_digest(payload), refers_to, DATE)


def test_written_archives_are_plain_gzip(spark):
    pages = spark.createDataFrame([(1, "http://a\r\nb", "x\0é" * 50), (2, None, None)], "page_id long, url string, html string")
    folder = new_output_dir(spark, "archives")
    warc.write_archives(pages, folder)
    whole = b"".join(gzip.decompress(bytes(r.content)) for r in
                     spark.read.format("binaryFile").load(folder).collect() if r.length)
    assert whole.count(b"WARC/1.1\r\n") == 2 and ("x\0é" * 50).encode() in whole and b"http://a%0D%0Ab" in whole


def expected(pages):
    groups = collections.defaultdict(list)
    for page_id, html in pages:
        groups[html or ""].append(page_id)
    out = []
    for html, ids in groups.items():
        first = min((i for i in ids if i is not None), default=None)
        for i in ids:
            revisit = first is not None and i != first
            out.append((i, len(html.encode()), warc.payload_digest(html.encode()), "revisit" if revisit else "response",
                        first if revisit else None))
    return sorted(out, key=str)


def test_round_trip(spark, odd_dir, small_dir):
    for folder in (small_dir, odd_dir):
        pages = [(r.page_id, r.html) for r in spark.read.parquet(f"{folder}/pages.parquet").collect()]
        assert sorted(map(tuple, warc.archive_pages(spark, folder).collect()), key=str) == expected(pages)


def test_small_payloads_can_stay_responses(spark):
    pages = spark.createDataFrame([(i, "u", "ab" if i < 3 else "abcd") for i in range(5)], "page_id int, url string, html string")
    folder = new_output_dir(spark, "archives")
    warc.write_archives(pages, folder, revisit_from_bytes=3)
    types = {r.record_id: r.record_type for r in warc.read_archives(spark, folder).collect()}
    assert [types[f"urn:page:{i}"] for i in range(5)] == ["response"] * 4 + ["revisit"]


def test_salvage_of_damaged_archives():
    # Archives deliberately damaged for the test: flipped bytes, cut members, foreign bytes between records.
    rng = random.Random(5)
    for packed in (True, False):
        parts = [one(i, rng.randbytes(300) + b"WARC/1.0 \x1f\x8b\x08") for i in range(30)]
        parts = [warc.member(p) if packed else p for p in parts]
        hurt = {3, 4, 11, 29}
        for i in hurt:
            at = len(parts[i]) - 150
            parts[i] = parts[i][:at] + bytes([parts[i][at] ^ 255]) + parts[i][at + 1:] if i != 29 else parts[i][:at]
        parts[20] = b"junk\0" + parts[20]
        data = b"".join(parts)
        found = list(warc.salvage(data))
        assert [f[3]["record_id"] for f in found if f[2] is None] == [f"urn:page:{i}" for i in range(30) if i not in hurt]
        starts = [sum(map(len, parts[:i])) for i in range(31)]
        assert [(a, b) for a, b, why, _ in found if why] == [
            (starts[3], starts[5]), (starts[11], starts[12]), (starts[20], starts[20] + 5), (starts[29], len(data))]


def test_salvage_within_one_damaged_member():
    # One member for all records, deliberately damaged for the test.
    rng = random.Random(6)
    parts = [one(i, rng.randbytes(3000)) for i in range(60)]
    wrong = parts[7][:-50] + b"?" * 10 + parts[7][-40:]
    whole = warc.member(b"".join(parts))
    cases = {"digest": (warc.member(b"".join([*parts[:7], wrong, *parts[8:]])), [i for i in range(60) if i != 7]),
             "checksum": (whole[:-6] + bytes([whole[-6] ^ 255]) + whole[-5:], list(range(60))),
             "cut": (whole[:-2000], list(range(59))),
             "stored": (warc.member(b"".join(parts), 0)[:-2000], list(range(59)))}
    for data, want in cases.values():
        found = list(warc.salvage(data + warc.member(one(99, b"next"))))
        assert [f[3]["record_id"] for f in found if f[2] is None] == [f"urn:page:{i}" for i in [*want, 99]]
        assert [(a, b) for a, b, why, _ in found if why] == [(0, len(data))]


def test_members_above_16_mib_end_in_zero():
    assert warc.member(bytes(17 << 20))[-1] == 0


def test_empty_table(spark):
    folder = new_output_dir(spark, "archives")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert warc.read_archives(spark, folder).count() == 0
