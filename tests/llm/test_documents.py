"""Per-document operators and groupings against plain versions, on odd tables and invented texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pytest

import corpus_pipeline
from grantscope.llm import (
    byte_pairs,
    host_quality,
    licenses,
    mixing,
    near_duplicates,
    repeats,
    secret_scan,
    word_pieces,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts(spark, odd):
    rows = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text for r in rows}


def rows_by_id(df):
    return {r.doc_id: r for r in df.collect()}


def invented(spark, rows, schema="doc_id long, text string, source string, `row` int"):
    """Documents made up for the test, with a column name that operators use themselves."""
    return spark.createDataFrame(rows, schema)


ODD_TEXTS = ["", None, "one", "a b " * 40, "x" * 5000, "\n\n \t\n", "é 字 😀\x0b!", "same line\nsame line\n"]


@pytest.fixture(scope="module")
def odd_documents(spark):
    rows = [(i, t, None if i % 3 else "s", i) for i, t in enumerate(ODD_TEXTS)]
    return invented(spark, [*rows, rows[3], (None, "one two three", "s", 1)])


def repeated_words(words, width=8):
    windows = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(width)}
    return len(covered)


def test_quality_measures(spark, odd, texts):
    found = rows_by_id(host_quality.document_quality(spark, odd))
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        words = WORD.findall(text or "")
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        repeated = repeated_words(words)
        row = found[doc_id]
        assert row.n_words == len(words)
        assert row.word_chars == sum(map(len, words))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == repeated
        assert row.base_failed == (len(words) < 20 or 100 * repeated > 30 * len(words))
        assert not (row.kept and row.base_failed)


def test_junk_host_takes_its_documents_along(spark):
    good = " ".join(f"word{i}" for i in range(30))
    rows = [(i, "short", "junk", i) for i in range(40)] + [(100, good, "junk", 0)]
    rows += [(200 + i, good, "fine", i) for i in range(40)] + [(300, good, None, 0)]
    kept = host_quality.passing_documents(invented(spark, rows))
    assert {r.source for r in kept.collect()} == {"fine", None}
    assert kept.columns == ["doc_id", "text", "source", "row"]


def test_stages_accept_odd_rows(odd_documents):
    columns = odd_documents.columns
    for stage in (
        host_quality.passing_documents,
        near_duplicates.first_of_each_group,
        secret_scan.without_secrets,
        mixing.mixed_documents,
    ):
        assert stage(odd_documents).columns == columns
        assert stage(odd_documents.limit(0)).count() == 0
    stays = near_duplicates.first_of_each_group(odd_documents)
    assert sorted(r.doc_id for r in stays.collect() if r.doc_id is not None) == list(range(8))


def test_each_stage_can_be_read_afterwards(spark, small, monkeypatch):
    received = []

    def first_rows(spark, docs, folder):
        received.append(docs.inputFiles())
        return docs.where("doc_id < 50")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("first rows", first_rows), ("again", first_rows)])
    result = corpus_pipeline.run(spark, small)
    assert "/1-first-rows/" in received[1][0] and "/2-again/" in result.inputFiles()[0]
    first = spark.read.parquet(os.path.dirname(received[1][0]))
    assert first.count() == result.count() > 0


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_licenses(spark, odd, texts):
    found = rows_by_id(licenses.document_licenses(spark, odd))
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
        places, labels = [], set()
        for phrase, label in licenses.COUNTED_PHRASES.items():
            parts = phrase.split()
            at = [i for i in range(len(words)) if words[i : i + len(parts)] == parts]
            places += at
            labels |= {label} if at else set()
        row = found[doc_id]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == (
            (min(places), max(places)) if places else (None, None)
        )
        assert row.base_labels == ",".join(sorted(labels))
        assert labels <= set(row.labels.split(",")) and 0 <= row.score <= 1


@pytest.mark.parametrize(
    "expression, names, value",
    [
        ("MIT", {"mit"}, 1.0),
        ("GPL-2.0 OR MIT */", {"gpl-2.0", "mit"}, 1.0),
        ("MIT AND (GPL-3.0 WITH x-exception OR Unknown)", {"mit", "gpl-3.0", "x-exception", "unknown"}, 0.5),
        ("MIT OR GPL-2.0 AND CC-BY-NC-4.0", {"mit", "gpl-2.0", "cc-by-nc-4.0"}, 1.0),
        ("(MIT", set(), 0.0),
        ("AND", set(), 0.0),
        ("MIT and you may copy it", {"mit"}, 1.0),
        ("MIT OR Zlib", {"mit", "zlib"}, 1.0),
        ("mit and gpl-2.0 with classpath-exception", {"mit", "gpl-2.0", "classpath-exception"}, 0.5),
        ("(MIT or Apache-2.0) and (other words)", {"mit", "apache-2.0"}, 1.0),
        ("MIT or", {"mit"}, 1.0),
        ("MIT OR", set(), 0.0),
    ],
)
def test_license_expressions(expression, names, value):
    assert licenses.evaluated(expression) == (names, value)


def test_license_phrases_are_counted_in_words():
    found = licenses.scan("Cc-by cc BY. All rights reserved\nSPDX-License-Identifier: MIT")
    assert found[:4] == (11, 3, 0, 4)
    assert found[4:] == ("cc-by,reserved", "cc-by,mit,reserved", 1.0)


def test_license_tags_in_running_text():
    tag = "SPDX-License-Identifier:"
    found = licenses.scan(f"é {tag} MIT some text {tag} GPL-3.0-only\r\nor Zlib. spdx license identifier: ISC")
    assert found[5:] == ("gpl-3.0-only,mit", 0.5)
    assert licenses.scan(f"{tag} MIT OR {tag}GPL-3.0-only")[5:] == ("gpl-3.0-only", 0.0)
    assert licenses.scan(f"{tag}\nMIT")[5:] == ("", 0.0)


def test_secrets(spark, odd, texts):
    found = rows_by_id(secret_scan.document_secrets(spark, odd))
    assign = re.compile(
        r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]"""
        r"""|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    for doc_id, text in texts.items():
        spans = [("assign", m) for m in assign.finditer(text or "") if len(m[2]) >= 6]
        spans += [("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
        spans += [("hex", m) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
        spans.sort(key=lambda x: (x[1].start(), secret_scan.KINDS.index(x[0])))
        told = [f"{kind}:{m.start()}:{m.end()}" for kind, m in spans]
        row = found[doc_id]
        assert row.base_sha256 == hashlib.sha256(",".join(told).encode()).hexdigest()
        assert set(told) <= set(row.spans.split(",")) | {""}


def test_random_strings_are_found_and_masked(spark):
    # Made-up strings: a random key, a UUID, a named checksum and ordinary long words.
    rows = [
        (1, "key qZ8xV3pLw9Tn2RkY7bHd5Jm end", "s", 0),
        (2, "id 123e4567-e89b-12d3-a456-426614174000", "s", 0),
        (3, "see sha256-qZ8xV3pLw9Tn2RkY7bHd5Jm", "s", 0),
        (4, "internationalization_of_documents_2024", "s", 0),
        (5, None, "s", 0),
    ]
    found = rows_by_id(secret_scan.without_secrets(invented(spark, rows)))
    assert found[1].text == "key [secret] end"
    assert [found[i].text for i in (2, 3, 4, 5)] == [r[1] for r in rows[1:]]


def test_keys_of_letters_and_keys_behind_known_shapes_are_masked(spark):
    # Made-up strings: random letters, an access key with its secret, and ordinary long words.
    access = "AKIA" + "QZ7XK2PLM9TRW4VB"
    rows = [
        (1, "key qZxVpLwTnRkYbHdJmGsFc end", "s", 0),
        (2, f"use {access}/wq8Zx3VpLw9Tn2RkY7bHd5Jm+cGs end", "s", 0),
        (3, f"use {access} end", "s", 0),
        (4, "src/main/resources/documents and Internationalization_of_documents", "s", 0),
    ]
    documents = invented(spark, rows)
    found = rows_by_id(secret_scan.without_secrets(documents))
    assert [found[i].text for i in (1, 2, 3)] == ["key [secret] end", "use [secret] end", "use [secret] end"]
    assert found[4].text == rows[3][1]


def test_spans_cover_a_string_together():
    span = [(2, 3, 9)]
    assert secret_scan.uncovered(span, [(0, 0, 5), (5, 1, 9)]) == []
    assert secret_scan.uncovered(span, [(0, 0, 5), (6, 1, 9)]) == span
    assert secret_scan.uncovered(span, [(2, 1, 8)]) == span
    assert secret_scan.uncovered(span, [(0, 0, 9), (1, 1, 3), (20, 1, 30)]) == []
    assert secret_scan.uncovered(span, []) == span


def test_encoding_by_halves_equals_whole_encoding(texts):
    ranks = byte_pairs.load_ranks(byte_pairs.default_vocabulary())
    encoding, lengths = byte_pairs.tokenizer(ranks)
    samples = [t for t in texts.values() if t][:60] + [t for t in ODD_TEXTS if t]
    samples += ["it's  12 o'clock...  \n\n we'll ''ll see  ", "字字，字字。" * 50, "aaaa" * 100]
    for text in samples:
        text = text[:3000]
        for part in (1, 7, 50):
            ids = byte_pairs.encode_by_halves(text, encoding.encode_to_numpy, lengths, part)
            assert ids.tolist() == encoding.encode_ordinary(text)


def test_encoded_documents_equal_whole_encoding(spark, odd, texts):
    encoding, _ = byte_pairs.tokenizer(byte_pairs.load_ranks(byte_pairs.default_vocabulary()))
    for doc_id, row in rows_by_id(byte_pairs.document_tokens(spark, odd)).items():
        text = texts[doc_id] or ""
        ids = encoding.encode_ordinary(text)
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def test_long_runs_of_blanks():
    encoding, lengths = byte_pairs.tokenizer(byte_pairs.load_ranks(byte_pairs.default_vocabulary()))
    for text in ("a" + " " * 60_000 + "b", " " * 60_000, "x \n" + "\n" * 70_000 + "\u2003.", " " * 50_000 + "\n"):
        assert byte_pairs.encode_text(text, encoding, lengths).tolist() == encoding.encode_ordinary(text)
    text = "a" + " " * 2_000_000 + "b"
    ids = byte_pairs.encode_text(text, encoding, lengths)
    assert byte_pairs.decode_by_halves(ids, encoding) == text.encode()


def test_mixture_meets_targets(spark, medium):
    rows = mixing.document_mixture(spark, medium).collect()
    documents = spark.read.parquet(f"{medium}/documents.parquet")
    source = {r.doc_id: r.source for r in documents.select("doc_id", "source").collect()}
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
        assert 0 <= r.taken <= 2 * r.size
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(sorted(sizes))}
    expected, open_sources = {}, set(sizes)
    while True:
        left = 1.5 * sum(sizes.values()) - sum(expected.values())
        share = {s: left * weights[s] / sum(weights[x] for x in open_sources) for s in open_sources}
        full = {s for s in open_sources if share[s] > 2 * sizes[s]}
        if not full:
            break
        expected |= {s: 2 * sizes[s] for s in full}
        open_sources -= full
    expected |= share
    assert target == pytest.approx(expected)
    assert all(abs(taken[s] - target[s]) < 0.1 * sizes[s] for s in sizes)
    assert sorted(rows) == sorted(mixing.document_mixture(spark, medium).collect())


def greedy(word, vocabulary):
    pieces, at = 0, 0
    while at < len(word):
        end = max((e for e in range(at + 1, len(word) + 1) if word[at:e] in vocabulary), default=0)
        if not end:
            return 1
        pieces, at = pieces + 1, end
    return pieces


def test_piece_counts_equal_greedy_matching():
    import random

    random.seed(3)
    for _ in range(200):
        vocabulary = {"".join(random.choices("ab\n", k=random.randint(1, 4))) for _ in range(8)}
        vocabulary = {p for p in vocabulary if "\n" not in p[:-1]}
        counter = word_pieces.PieceCounter(vocabulary)
        for _ in range(20):
            word = "".join(random.choices("abc", weights=(6, 6, 1), k=random.randint(1, 9)))
            assert counter[word] == greedy(word + "\n", vocabulary)


def test_piece_counts_of_documents(spark, odd, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    vocabulary = set(word_pieces.read_vocabulary(path))
    rows = rows_by_id(word_pieces.document_piece_counts(spark, odd))
    for doc_id in sorted(texts)[:40]:
        words = word_pieces.WORD.findall((texts[doc_id] or "").lower())
        spelled = [w.encode().decode("latin-1") + "\n" for w in words]
        expected = sum(greedy(w, vocabulary) for w in spelled if len(w) < 200)
        if all(len(w) < 200 for w in spelled):
            assert (rows[doc_id].n_words, rows[doc_id].n_pieces) == (len(words), expected)


def test_repeated_passages(spark):
    import random

    random.seed(5)
    text = lambda n: " ".join("".join(random.choices("abcdefghij", k=6)) for _ in range(n))
    passage = text(55)
    rows = [(i, f"{text(40)} {passage if i < 6 else ''} {text(30)}", "s", 0) for i in range(12)]
    documents = invented(spark, [*rows, (20, None, "s", 0), (21, "", "s", 0)]).select("doc_id", "text")
    found = repeats.repeated_passages(documents)
    assert {r.doc_id for r in found.collect()} == set(range(6))
    cleaned = rows_by_id(repeats.without_repeats(documents, found))
    assert len(cleaned[0].text) == len(rows[0][1]) and cleaned[20].text is None
    assert all(len(cleaned[i].text) < len(rows[i][1]) - 150 for i in range(1, 6))


def random_words(draw, n, longest=6):
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(1, longest))) for _ in range(n))


def test_passages_repeated_within_a_text_or_without_an_id(spark):
    draw = random.Random(6)
    inside, nameless = random_words(draw, 60, 9), random_words(draw, 60, 9)
    twice = f"{random_words(draw, 40)} {inside} {random_words(draw, 40)} {inside} end"
    rows = [(1, twice, "s", 0), (2, random_words(draw, 200), "s", 0)]
    rows += [(None, f"{random_words(draw, 30)} {nameless} {i}", "s", 0) for i in range(2)]
    rows += [(3, rows[1][1][:50], "s", 0), rows[1]]
    documents = invented(spark, rows).select("doc_id", "text")
    found = repeats.repeated_passages(documents)
    assert sorted(str(r.doc_id) for r in found.collect()) == ["1", "1", "None", "None"]
    cleaned = {r.text for r in repeats.without_repeats(documents.where("doc_id = 1"), found).collect()}
    (text,) = cleaned
    assert inside in text and len(text) < len(twice) - len(inside) / 2


@pytest.mark.parametrize("letters, size", [("abcdefghij", 5_000), ("天地玄黄宇宙洪荒日月盈昃", 60), ("กขคงจฉชซ", 60)])
def test_passages_without_blanks(spark, letters, size):
    draw = random.Random(9)
    passage = "".join(draw.choices(letters, k=size))
    around = ["".join(draw.choices(letters, k=n)) for n in (37, 1_203, 4_001, 650)]
    rows = [(1, around[0] + passage + around[1]), (2, around[2] + passage), (3, "".join(draw.choices(letters, k=6_000)))]
    rows += [(4, around[3]), (5, around[3])]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeats.repeated_passages(documents)
    assert {r.doc_id for r in found.collect()} == {1, 2, 4, 5}
    cleaned = rows_by_id(repeats.without_repeats(documents, found))
    assert len(cleaned[1].text) == len(rows[0][1]) and cleaned[3].text == rows[2][1]
    assert len(cleaned[2].text) < len(rows[1][1]) - size / 4


def test_pieces_of_many_texts_make_no_passage(spark):
    draw = random.Random(7)
    pieces = [random_words(draw, 20) for _ in range(12)]
    rows = [(i, f"{random_words(draw, 30)} {p} {random_words(draw, 30)}", "s", 0) for i, p in enumerate(pieces)]
    documents = invented(spark, [*rows, (99, " ".join(pieces), "s", 0)])
    assert repeats.repeated_passages(documents).count() == 0


def test_every_passage_of_fifty_words_is_found():
    draw = random.Random(8)
    for i in range(3000):
        longest = (1, 2, 8)[i % 3]
        passage = random_words(draw, 50, longest)
        digests = []
        for blank in " \n":
            around = [random_words(draw, draw.randint(1, 30), longest) for _ in range(2)]
            text = blank.join([around[0], passage, around[1]])
            digests.append(set(repeats.text_runs(text, repeats.MIN_PASSAGE_WORDS)[4].tolist()))
        assert digests[0] & digests[1]


def shingle_set(text, size):
    words = WORD.findall(lowered(text))
    size = min(size, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


def brute_components(texts, size, percent):
    sets = {i: shingle_set(t, size) for i, t in texts.items()}
    group = {i: i for i in sets}

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    holders = {}
    for i in sorted(sets):
        near = Counter(j for s in sets[i] for j in holders.get(s, ()))
        for j, common in near.items():
            if 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                a, b = sorted((find(i), find(j)))
                group[b] = a
        for s in sets[i]:
            holders.setdefault(s, []).append(i)
    return {i: (len(sets[i]), find(i)) for i in sets}


def test_near_duplicates(spark, odd, texts):
    found = near_duplicates.near_duplicate_groups(spark, odd).collect()
    assert len(found) == len(texts)
    expected = brute_components(texts, 3, 85)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_large_group_of_graded_copies(spark):
    """Copies with a few to many changed words, so that only some pairs are linked."""
    import random

    random.seed(8)
    base = [f"w{i}" for i in range(150)]
    texts = {}
    for i in range(150):
        words = list(base)
        for k in random.sample(range(150), random.randint(1, 12)):
            words[k] = f"x{random.random()}"
        texts[i] = " ".join(words)
    documents = invented(spark, [(i, t, "s", 0) for i, t in texts.items()])
    found = near_duplicates.components(documents.select("doc_id", "text"), 3, 85)
    expected = {i: c for i, (_, c) in brute_components(texts, 3, 85).items()}
    assert {r.doc_id: r.component_id for r in found.collect()} == expected


def test_rare_shingles_find_every_link(spark):
    # Made-up sets: a frequent passage with own and shared shingles in between.
    draw = random.Random(3)
    sets = []
    for _ in range(120):
        shared = set(draw.sample(range(40), draw.randint(33, 40)))
        sets.append(sorted(shared | {100 + draw.randrange(30) for _ in range(draw.randrange(4))}))
    hashes = spark.createDataFrame(list(enumerate(sets)), "doc_id long, hashes array<long>")
    nodes = hashes.selectExpr(
        "1L as bucket", "doc_id as doc", "size(hashes) as n", "doc_id as component"
    )
    found = near_duplicates._rare_shingle_links(nodes, hashes, 85).collect()
    wanted = {
        frozenset((i, j))
        for i, a in enumerate(sets)
        for j, b in enumerate(sets[:i])
        if 100 * len({*a} & {*b}) >= 85 * len({*a} | {*b})
    }
    assert wanted
    assert {frozenset(pair) for pair in found} == wanted


def test_chunks_cover_the_text():
    for text in [t for t in ODD_TEXTS if t] + ["word " * 500]:
        ends = repeats.cuts(text).tolist()
        assert ends[-1] == len(text) and ends == sorted(set(ends))
