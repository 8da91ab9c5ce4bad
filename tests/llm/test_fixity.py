"""Test WARC round trips, and fixity audits of archives with injected corruption."""

import gzip
import hashlib
import re
import shutil
import tracemalloc
from collections import defaultdict
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pixelfold.llm import fixity, warc
from pixelfold.llm.fixity import audit, build_tree, read_tree
from pixelfold.runtime import create_local_frame
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def record(record_id, body):
    header = f"WARC/1.0\r\nWARC-Record-ID: <{record_id}>\r\ncontent-length: {len(body.encode())}\r\n\r\n"
    return f"{header}{body}\r\n\r\n".encode()


def members(count, prefix="r"):
    return [
        gzip.compress(record(f"{prefix}{i}", generate_text(i, 500)), 0, mtime=0)
        for i in range(count)
    ]


def flip_bit(data, offset):
    return data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :]


def build_tree_from_files(spark, archive_dir, files):
    archive_dir.mkdir()
    for name, parts in files.items():
        (archive_dir / name).parent.mkdir(exist_ok=True)
        (archive_dir / name).write_bytes(b"".join(parts))
    return build_tree(spark, str(archive_dir), f"{archive_dir}-tree")


def test_written_files_are_valid_warc_and_contain_all_pages(spark, tmp_path):
    pages = [
        (i, f"https://example.org/{i}", html) for i, html in enumerate(EDGE_CASE_TEXTS)
    ]
    pages += [
        (None, None, "WARC/1.1\r\n\r\n"),
        (50, "https://example.org/a b\r\nX: y", "z" * 2**24),
        pages[3],
    ]
    pages_df = (
        create_local_frame(spark, pages, PAGES_SCHEMA)
        .repartition(2)
        .withColumns({"member": F.lit(1), "record": F.lit(2)})
    )
    warc.write_archive(
        warc.build_page_records(pages_df, F.timestamp_seconds(F.lit(86_461))),
        str(tmp_path / "archive"),
    )

    files = sorted(tmp_path.glob("archive/*.warc.gz"))
    actual = []
    content = b"".join(gzip.decompress(file.read_bytes()) for file in files)
    while content:
        header, _, content = content.partition(b"\r\n\r\n")
        fields = dict(
            line.split(": ", 1)
            for line in header.decode().removeprefix("WARC/1.1\r\n").split("\r\n")
        )
        block = content[: int(fields["Content-Length"])]
        content = content[int(fields["Content-Length"]) + 4 :]
        assert (
            fields["WARC-Block-Digest"] == f"sha256:{hashlib.sha256(block).hexdigest()}"
        )
        assert fields["WARC-Date"] == "1970-01-02T00:01:01Z"
        assert re.fullmatch("<urn:uuid:[0-9a-f-]{36}>", fields["WARC-Record-ID"])
        actual.append((fields["WARC-Target-URI"], block.decode()))
    assert len(files) == 2
    assert sorted(actual) == sorted(
        (re.sub(r"\s", "%20", url or "about:blank"), html or "")
        for _, url, html in pages
    )

    shutil.copytree(tmp_path / "archive", tmp_path / "replica")
    (tmp_path / "replica" / files[0].name).write_bytes(
        flip_bit(files[0].read_bytes(), 40)
    )
    trees = [
        build_tree(spark, f"{tmp_path}/{name}", f"{tmp_path}/{name}-tree")
        for name in ("archive", "replica")
    ]
    assert [row[:3] for row in audit(*trees).collect()] == [
        (files[0].name, 0, "corrupt")
    ]


@pytest.mark.parametrize("compressed", [True, False])
def test_corrupt_byte_does_not_affect_other_records(compressed):
    parts = [record(record_id, "some body") for record_id in "abc"]
    parts = [gzip.compress(part) for part in parts] if compressed else parts
    for offset in range(len(parts[1])):
        content = parts[0] + flip_bit(parts[1], offset) + parts[2]
        spans = list(warc.scan_records(memoryview(content), compressed))
        assert (
            b"".join(content[span.offset : span.offset + span.length] for span in spans)
            == content
        )
        assert spans[0] == (0, len(parts[0]), True, "<a>", None)
        assert spans[-1] == (
            len(content) - len(parts[2]),
            len(parts[2]),
            True,
            "<c>",
            None,
        )


@pytest.mark.parametrize("large", [False, True])
def test_audit_locates_each_type_of_corruption(spark, tmp_path, request, large):
    if large:
        request.getfixturevalue("nothing_is_small")
    long = members(60)
    short = members(3, "s")
    plain = [record("p", "plain body"), record("q", "more")]
    primary = {
        "a b/long.warc.gz": long,
        "plain.warc": plain,
        "twice.warc.gz": short * 2,
        "empty.warc": [],
    }
    primary |= {f"{name}.warc.gz": short for name in ("cut", "gap", "grown")} | {
        "lost.warc.gz": short[:1]
    }
    replica = {
        name: parts for name, parts in primary.items() if name != "lost.warc.gz"
    } | {
        "a b/long.warc.gz": [
            flip_bit(part, 900) if i in (7, 8, 50) else part
            for i, part in enumerate(long)
        ],
        "plain.warc": [record("p", "plain bodY"), plain[1]],
        "cut.warc.gz": [short[0], short[1][:100]],
        "gap.warc.gz": [short[0], short[2]],
        "grown.warc.gz": [*short[:2], long[9], short[2]],
    }
    rows = audit(
        build_tree_from_files(spark, tmp_path / "primary", primary),
        build_tree_from_files(spark, tmp_path / "replica", replica),
    ).collect()
    assert sorted(
        (row.file.partition(".")[0], row.record_id, row.status) for row in rows
    ) == [
        *(("a b/long", f"<r{i}>", "corrupt") for i in (50, 7, 8)),
        ("cut", "<s1>", "corrupt"),
        ("cut", "<s2>", "missing"),
        ("gap", "<s1>", "missing"),
        ("gap", "<s2>", "moved"),
        ("grown", "<r9>", "extra"),
        ("grown", "<s2>", "moved"),
        ("lost", "<s0>", "missing"),
        ("plain", "<p>", "altered"),
    ]
    (corrupt_row,) = (row for row in rows if row.record_id == "<r50>")
    assert (corrupt_row.offset, corrupt_row.length) == (
        sum(map(len, long[:50])),
        len(long[50]),
    )


def test_audit_traverses_only_mismatched_subtrees(spark, tmp_path):
    parts = members(60)
    primary = build_tree_from_files(
        spark, tmp_path / "primary", {"a.warc.gz": parts, "b.warc.gz": parts}
    )
    replica = build_tree_from_files(
        spark,
        tmp_path / "replica",
        {"a.warc.gz": [flip_bit(parts[0], 50), *parts[1:]], "b.warc.gz": parts},
    )
    # Tamper with the leaf digests under matching ranges; the audit would report them if it visited them.
    is_pruned_leaf = F.expr(
        f"level = 0 AND (file != 'a.warc.gz' OR position >= {2 ** fixity.RANGE_BITS[0]})"
    )
    tampered = replica.withColumn(
        "digest", F.when(is_pruned_leaf, F.lit(b"false")).otherwise(F.col("digest"))
    )
    assert [row[:3] for row in audit(primary, tampered).collect()] == [
        ("a.warc.gz", 0, "corrupt")
    ]
    assert [row.status for row in audit(replica, primary).collect()] == [
        "primary_corrupt"
    ]
    assert audit(primary, read_tree(spark, f"{tmp_path}/primary-tree")).collect() == []


def test_empty_archive(spark, tmp_path):
    warc.write_archive(
        warc.build_page_records(
            create_local_frame(spark, [], PAGES_SCHEMA), F.lit(None)
        ),
        f"{tmp_path}/empty",
    )
    empty_tree = build_tree(spark, f"{tmp_path}/empty", f"{tmp_path}/empty-tree")
    assert audit(empty_tree, empty_tree).collect() == []
    single_record_tree = build_tree_from_files(
        spark, tmp_path / "one", {"a.warc.gz": members(1)}
    )
    assert [
        row.status
        for row in audit(
            single_record_tree, build_tree_from_files(spark, tmp_path / "none", {})
        ).collect()
    ] == ["missing"]
    with pytest.raises(FileExistsError):
        warc.write_archive(
            warc.build_page_records(
                create_local_frame(spark, [], PAGES_SCHEMA), F.lit(None)
            ),
            f"{tmp_path}/one",
        )


@pytest.mark.parametrize("compressed", [True, False])
@pytest.mark.parametrize(
    "gap", [1, *range(warc.INFLATE_STEP - 7, warc.INFLATE_STEP + 3)]
)
def test_scan_finds_records_across_block_boundaries(compressed, gap):
    parts = [record(record_id, generate_text(record_id, 40)) for record_id in "abc"]
    parts = [gzip.compress(part, mtime=0) for part in parts] if compressed else parts
    content = parts[0] + b"?" * gap + parts[1] + parts[2][:-9]
    expected = [
        (len(parts[0]), True),
        (gap, False),
        (len(parts[1]), True),
        (len(parts[2]) - 9, False),
    ]
    for block_bytes in (7, 1000, len(content)):
        spans = warc.scan_records(
            warc.BlockCachedFile(pa.BufferReader(content), block_bytes), compressed
        )
        assert [(span.length, span.intact) for span in spans] == expected


def test_hashing_large_file_uses_bounded_memory(tmp_path, monkeypatch):
    block_bytes, size = 2**18, 2**23
    monkeypatch.setattr(fixity, "BLOCK_BYTES", block_bytes)
    with open(tmp_path / "large.warc", "wb") as file:
        file.write(f"WARC/1.1\r\nContent-Length: {size}\r\n\r\n".encode())
        file.seek(size, 1)
        file.write(b"\r\n\r\n" + record("last", "body"))
    tracemalloc.start()
    with pa.OSFile(str(tmp_path / "large.warc")) as file:
        first_leaf, last_leaf, *_ = fixity._file_nodes(
            "large.warc", warc.BlockCachedFile(file, block_bytes)
        )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    with open(tmp_path / "large.warc", "rb") as file:
        assert first_leaf[3] == hashlib.sha256(file.read(last_leaf[2])).digest()
    assert last_leaf[6] == "<last>" and peak < 5 * block_bytes


def test_audit_covers_files_regardless_of_name_or_size(spark, tmp_path):
    """Audit results match a direct comparison of every record or byte range."""
    names = [
        "a.warc.gz",
        "_b.warc.gz",
        ".c.warc.gz",
        "_2024/a.warc.gz",
        "D.WARC.GZ",
        "e.warc.wet.gz",
        "é 1:%.warc.gz",
    ]
    primary = dict.fromkeys(names, members(7)) | {
        "index.cdx": [b"x" * 2**16] * 3 + [b"end"],
        "_EMPTY": [b""],
    }
    replica, expected = {}, [("_EMPTY", 0, "missing")]
    for file_index, (name, parts) in enumerate(list(primary.items())[:-1]):
        replica[name] = [
            flip_bit(part, 900) if i == file_index % len(parts[1:]) else part
            for i, part in enumerate(parts)
        ]
        for offset, primary_part, replica_part in zip(
            accumulate(map(len, parts), initial=0), parts, replica[name]
        ):
            expected += [(name, offset, "corrupt" if name in names else "altered")] * (
                primary_part != replica_part
            )
    rows = audit(
        build_tree_from_files(spark, tmp_path / "primary", primary),
        build_tree_from_files(spark, tmp_path / "replica", replica),
    ).collect()
    assert len(rows) == 9 and sorted(row[:3] for row in rows) == sorted(expected)


def test_merkle_root_matches_reference_implementation(spark, tmp_path):
    files = {"a.warc.gz": members(40), "b.warc.gz": members(1)}
    group_ids = dict(
        create_local_frame(spark, zip(files), "name STRING")
        .selectExpr("*", "pmod(xxhash64(name), 4096)")
        .collect()
    )
    entries = []
    for name, parts in files.items():
        nodes = dict(
            zip(accumulate(map(len, parts), initial=0), map(hashlib.sha256, parts))
        )
        for range_bytes in (2**16, 2**21, 2**26, 2**63):
            children = nodes
            nodes = defaultdict(hashlib.sha256)
            for offset, child in children.items():
                nodes[offset - offset % range_bytes].update(
                    offset.to_bytes(8) + child.digest()
                )
        group_hash = hashlib.sha256(f"0 {nodes[0].hexdigest().upper()} {name}".encode())
        entries.append(f"{group_ids[name]} {group_hash.hexdigest().upper()} ")
    (root,) = (
        build_tree_from_files(spark, tmp_path / "archive", files)
        .filter(f"level = {fixity.ROOT_LEVEL}")
        .collect()
    )
    assert root.digest == hashlib.sha256("\n".join(sorted(entries)).encode()).digest()


def test_audit_scans_only_leaves_of_corrupt_file_group(spark, tmp_path, rows_scanned):
    files = {f"{i}.warc.gz": members(10) for i in range(12)}
    primary = build_tree_from_files(spark, tmp_path / "primary", files)
    replica = build_tree_from_files(
        spark,
        tmp_path / "replica",
        files | {"5.warc.gz": members(9) + [flip_bit(members(10)[9], 50)]},
    )
    assert max(rows_scanned(lambda: audit(primary, replica).collect(), "digest")) <= 12
