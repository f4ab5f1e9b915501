import gzip
import hashlib

from pyspark.sql import functions as F

from aqspark.llm.web_archives import arc_records, read_arc, read_warc, unreadable_parts, warc_records, write_warc


def arc(version, records):
    """A made-up ARC file."""
    more = b"" if version == 1 else b"200 - - 0 x.arc "
    about = f"{version} 0 test\nfields\n".encode()
    lines = [b"filedesc://x.arc 0.0.0.0 20200101000000 text/plain " + more + str(len(about)).encode() + b"\n" + about]
    for url, body in records:
        lines.append(f"{url} 192.0.2.1 20200102030405 text/html ".encode() + more
                     + str(len(body)).encode() + b"\n" + body)
    return b"\n".join(lines) + b"\n"


def test_archives_round_trip(spark, tmp_path):
    page = b"HTTP/1.1 200 OK\r\nX: 1\r\n\r\n"
    big = bytes(range(256)) * 5
    huge = b"z" * (17 << 20)
    first = [("http://a/", page + big), ("http://b/ c", page), ("dns:a", b"no http\n\n" + big)]
    second = [("http://c/", page + big), ("http://d/", page + b"short"), ("http://e/", page + b"short"),
              ("http://f/", page + huge)]
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc/1.arc").write_bytes(arc(1, first))
    (tmp_path / "arc/2.arc.gz").write_bytes(gzip.compress(arc(2, second)))
    (tmp_path / "arc/3.arc").write_bytes(b"")
    write_warc(read_arc(spark, str(tmp_path / "arc")), str(tmp_path / "warc"))
    rows = {r.url: r for r in read_warc(spark, str(tmp_path / "warc")).collect()}
    assert set(rows) == {u for u, _ in first + second}
    kinds = {u: r.record_type for u, r in rows.items()}
    assert sorted((kinds["http://a/"], kinds["http://c/"])) == ["response", "revisit"]
    assert kinds["dns:a"] == "resource" and kinds["http://d/"] == kinds["http://e/"] == "response"
    for url, body in first + second:
        payload = body.removeprefix(page)
        assert rows[url].payload_digest == hashlib.sha256(payload).hexdigest()
        assert bytes(rows[url].payload) == (b"" if kinds[url] == "revisit" else payload)
        assert rows[url].date == "2020-01-02T03:04:05Z"
    revisit = next(r for r in rows.values() if r.record_type == "revisit")
    assert revisit.refers_to in {r.record_id for r in rows.values() if r.record_type == "response"}
    files = [p.read_bytes() for p in (tmp_path / "warc").glob("part-*")]
    assert sum(1 for f in files for _ in warc_records(f)) == 7


def test_a_file_cut_short_gives_its_whole_records():
    data = arc(1, [("u:1", b"abc"), ("u:2", b"defghi")])
    assert [b for _, b in arc_records(data[:-4])] == [b"abc"]
    assert list(arc_records(gzip.compress(data)[:20])) == []


def test_unreadable_parts_are_set_aside(spark, tmp_path):
    whole = arc(1, [("u:1", b"first"), ("u:2", b"second"), ("u:3", b"third"), ("u:4", b"fourth")])
    broken = (whole.replace(b"u:2 192.0.2.1 20200102030405 text/html 6", b"u:2 192.0.2.1 text/html six")
              .replace(b"u:3 192.0.2.1 20200102030405", b"u:3 192.0.2.1 20200230000000"))
    assert [(r and r["url"], b) for r, b in arc_records(broken)] == [
        ("u:1", b"first"), (None, b"u:2 192.0.2.1 text/html six\nsecond\n"),
        (None, b"u:3 192.0.2.1 20200230000000 text/html 5\nthird"), ("u:4", b"fourth")]
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc/a.arc").write_bytes(broken)
    (tmp_path / "arc/b.arc").write_bytes(whole.replace(b"1 0 test", b"7 0 test"))
    (tmp_path / "arc/c.arc").write_bytes(whole)
    path = str(tmp_path / "arc")
    assert sorted(r.url for r in read_arc(spark, path).collect()) == ["u:1", "u:1", "u:2", "u:3", "u:4", "u:4"]
    assert {r.file[-5:]: r.parts for r in unreadable_parts(spark, path).collect()} == {"a.arc": 2, "b.arc": 1}


def test_first_of_equal_payloads_is_the_response(spark, tmp_path):
    # Repeated records too: each has an identifier of its own.
    bodies = [bytes([97 + i % 3]) * (50 if i % 3 == 2 else 200) for i in range(12)]
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc/1.arc").write_bytes(arc(1, [(f"u:{i % 9}", b) for i, b in enumerate(bodies)]))
    records = read_arc(spark, str(tmp_path / "arc"))
    order = F.substr("url", F.lit(3)).cast("int")
    write_warc(records, str(tmp_path / "warc"), order=order)
    rows = read_warc(spark, str(tmp_path / "warc")).collect()
    assert len({r.record_id for r in rows}) == 12
    for digest in {r.payload_digest for r in rows}:
        equal = [r for r in rows if r.payload_digest == digest]
        stored = [r for r in equal if r.record_type != "revisit"]
        if digest == hashlib.sha256(bodies[2]).hexdigest():
            assert len(stored) == len(equal) == 4
        else:
            assert len(stored) == 1 and stored[0].url == min(r.url for r in equal)
            assert {r.refers_to for r in equal if r.record_type == "revisit"} == {stored[0].record_id}
