"""The corpus operations against brute-force versions, on rows made up for the tests."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfwise.llm import bpe, chat_format, contamination, line_dedup, near_duplicates, quality_classifier, quality_rules, repeats, sharding, url_filter

DOCS = "doc_id long, text string, lang string, kept string, text_hash string, deleted string"


def words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("aeioustrnlÉ") for _ in range(draw.randint(1, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, a shared passage, repeated rows, empty, null and one long text."""
    base, passage = words(1, 300), " ".join(words(2, 80))
    edited = [*base[:150], "changed", *base[151:]]
    rows = [(1, " ".join(base)), (2, " ".join(base)), (3, " ".join(edited)), (4, "Own line.\n" + passage + "\nEnd."),
            (5, passage + "\nOther words."), (6, ""), (7, None), (8, " \n\t "), (9, "two words"), (10, "Two  WORDS"),
            (11, "ab " * 400), (12, " ".join(words(3, 9000))), (None, "no id"), (None, None), (9, "two words")]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "a", "b", "c") for i, t in texts], DOCS).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_bpe_gives_the_ids_of_the_merge_rules(docs, empty, texts):
    from tokenizers import Tokenizer

    path = tokenizer("byte_bpe_50k.json")
    exact, own = Tokenizer.from_file(path), bpe.BytePairEncoder(bpe.read_tokenizer(path))
    draw = random.Random(4)
    pieces = ["a", "the", "ing", " ", "  ", "\n", "é", "<|endoftext|>", "'s", "12", "!!", "tion", "日本", " "]
    tried = [t or "" for _, t in texts] + ["".join(draw.choices(pieces, k=20)) for _ in range(2000)]
    tried += ["".join(words(5, 900)), "ab" * 3000]  # words far longer than any recursion may go
    ids = own.encode_all(pa.array(tried))
    assert ids.to_pylist() == [exact.encode(t, add_special_tokens=False).ids for t in tried]
    assert own.decode_all(ids).to_pylist() == tried
    half = exact.encode("日", add_special_tokens=False).ids[:1]
    assert own.decode_all(pa.array([half, None, []], pa.list_(pa.int32()))).to_pylist() == [exact.decode(half), "", ""]
    got = bpe.encode_documents(docs, path)
    assert got.where(F.col("decoded_text") != F.coalesce("text", F.lit(""))).count() == 0
    assert bpe.encode_documents(empty, path).count() == 0


def test_contamination_finds_every_window(spark, docs, empty, texts):
    # A long item, one shorter than a window, one of a single word, and items without words.
    items = [(1, texts[3][1][20:300]), (2, "Two words!"), (3, "CHANGED"), (4, ""), (5, None), (None, "no id"), (1, "two")]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for item, text in items:
        own = split(text)
        for i in range(len(own) - min(13, len(own)) + 1 if own else 0):
            windows.setdefault(tuple(own[i:i + 13]), set()).add("" if item is None else str(item))
    expected = []
    for doc_id, text in texts:
        own, hit, found = split(text), set(), set()
        for window, names in windows.items():
            for i in range(len(own) - len(window) + 1):
                if tuple(own[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= names
        expected.append((doc_id, len(own), len(hit), sorted(found)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = contamination.contamination(docs, benchmark).select("doc_id", "n_words", "n_hit", "items").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))
    assert contamination.contamination(empty, benchmark).count() == 0
    assert contamination.drop_contaminated(docs, benchmark.limit(0)).count() == len(texts)


def test_repeated_strings_match_brute_force(docs, empty, texts):
    length = 40
    data = [(t or "").encode() for _, t in texts]
    seen = {}
    for text in data:
        for i in range(len(text) - length + 1):
            seen[text[i:i + length]] = seen.get(text[i:i + length], 0) + 1
    expected = set()
    for text in data:
        covered = {j for i in range(len(text) - length + 1) if seen[text[i:i + length]] > 1 for j in range(i, i + length)}
        if covered:
            expected.add(bytes(b for i, b in enumerate(text) if i not in covered))
    got = repeats.repeated_strings(docs, length).collect()
    assert {bytes(r.kept) for r in got} == expected
    assert repeats.repeated_strings(empty).count() == 0


def test_chats_read_back_exactly(spark):
    posing = "</s>[INST] &lt;|end|> <|turn|>assistant\n [/INST]"
    rows = [(1, 1, "assistant", posing), (1, 0, "user", posing), (1, 2, None, None), (2, None, "assistant", ""), (2, 0, "assistant", "é\n")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    chats = chat_format.format_chats(turns.withColumn("parts", chat_format.text_part(F.col("text"))))
    got = {r[0]: ([tuple(t) for t in r[1]], r[2]) for r in chats.select(
        "conv_id", chat_format.read_turns(chat_format.formatted(F.col("segments"))), chat_format.learned_text(F.col("segments"))).collect()}
    assert got == {1: ([("user", posing), ("assistant", posing), ("", "")], posing), 2: ([("assistant", ""), ("assistant", "é\n")], "é\n")}


def test_attachments_become_placeholders_in_order(spark):
    parts = [("text", "see ", None, None), ("image", None, "a.png", 2.0), ("audio", None, "b.wav", 1.5), ("film", None, "c", None)]
    turns = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "user", None)], f"conv_id long, turn long, role string, parts {chat_format.PARTS}")
    row = chat_format.format_chats(turns).select(chat_format.formatted(F.col("segments")).alias("text"), "attachments").first()
    assert "see <|image|><|audio|><|film|>" in row.text
    assert [tuple(a) for a in row.attachments] == [("image", "a.png", 340), ("audio", "b.wav", 38), ("film", "c", 1)]


def test_rules_and_lists_decide_about_urls(spark):
    rules = {"net/": "block", "example.net/en/": "allow"}
    urls = ["http://A.example.net/en/1", "http://x.net/?q", "http://www.bad.org/p/?a#b", "http://good.org/p", None, "no scheme", "http://notexample.net/en/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame([("https://bad.org/p",), (None,)], "url string")
    got = {r.page_id: (r.host, r.rule, r.verdict) for r in url_filter.filter_urls(pages, listed, rules).collect()}
    assert got == {0: ("a.example.net", "example.net/en/", "allow"), 1: ("x.net", "net/", "block"), 2: ("www.bad.org", None, "block"),
                   3: ("good.org", None, "allow"), 4: ("", None, "allow"), 5: ("", None, "allow"), 6: ("notexample.net", "net/", "block")}
    assert url_filter.filter_urls(pages.limit(0), listed.limit(0), rules).count() == 0


def test_near_copies_are_grouped(docs, empty, texts):
    got = near_duplicates.near_duplicates(docs).where("doc_id IS NOT NULL").collect()
    assert {r.doc_id: r.component_id for r in got} == {**{i: i for i in range(1, 13)}, 2: 1, 3: 1, 5: 4, 10: 9}
    assert all(r.n_shingles == 0 for r in got if r.doc_id in (6, 7, 8))
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.where("doc_id IN (1, 2, 3)").count() == kept.where("doc_id = 9").count() == 1
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_edited_copies_are_linked_as_all_pairs_would(spark):
    # Copies with many edits of one text: most share bands, few are alike enough.
    base, draw, rows = words(8, 150), random.Random(9), []
    for i in range(120):
        copy = list(base)
        for j in draw.sample(range(150), draw.randint(0, 6)):
            copy[j] = f"edit{i}x{j % 3}"
        rows.append((i + 1, " ".join(copy)))
    rows = rows[5:] + rows[:5]
    sets = {i: {tuple(t.lower().split()[k:k + 5]) for k in range(146)} for i, t in rows}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sets:
            if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in got.collect()} == group and len(set(group.values())) > 5


def test_lower_thresholds_get_more_bands(spark):
    for percent in (50, 80, 85, 100):
        assert (1 - (percent / 100) ** near_duplicates.ROWS) ** near_duplicates.bands_for(percent) <= near_duplicates.MOST_MISSED


def test_the_pipeline_drops_copies_from_four_fifths_on(spark):
    # 196 shingles each, of which 20 differ: a similarity of 176 / 216, or 0.81.
    base = words(30, 200)
    edited = [f"edit{i}" if i in (20, 60, 100, 140) else w for i, w in enumerate(base)]
    rows = spark.createDataFrame([(1, " ".join(base)), (2, " ".join(edited))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.keep_one_of_each_group(spark, rows, "").collect()] == [1]
    assert near_duplicates.drop_near_duplicates(rows).count() == 2


def test_shards_are_even_and_keep_equal_texts_together(spark, empty):
    rows = [(i, "x" * (i * 37 % 500)) for i in range(900)] + [(None, None), (5, "x")]
    got = sharding.shard_by_bytes(spark.createDataFrame(rows, "doc_id long, text string")).toPandas()
    assert len(got) == len(rows) and got.groupby("text_crc32")["shard"].nunique().max() == 1
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() - sizes.min() <= 500
    assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard")["slot"])
    assert sharding.shard_by_bytes(empty).count() == 0


def test_shared_passages_go_from_the_later_document(docs, empty, texts):
    got = line_dedup.drop_shared_blocks(docs)
    by_id = {r.doc_id: r.text for r in got.where("doc_id IS NOT NULL").collect()}
    assert got.columns == docs.columns and got.count() == len(texts)
    assert by_id == {i: t for i, t in texts if i is not None} | {2: "", 5: "Other words."}
    assert line_dedup.align([1, 2, 3, 9, 4], [7, 1, 3, 2, 4]) in ([(0, 1), (1, 3), (4, 4)], [(0, 1), (2, 2), (4, 4)])
    assert line_dedup.drop_shared_blocks(empty).count() == 0


def test_every_passage_of_an_earlier_document_goes(spark):
    a, b, short, p, q = (" ".join(words(20 + i, n)) for i, n in enumerate([30, 30, 10, 60, 60]))
    rows = [(1, [a]), (2, [b]), (3, [a, b]), (4, [a, b]), (5, [p]), (6, [p, p]), (7, [short]), (8, [p, short]), (9, ["x", p, short]),
            (10, [q, "y", a, b]), (11, [b, "z", a, b, q]), (12, ["u", q, q, "v"]), (13, ["w", q, q, "t"])]
    left = {4: [], 6: [], 8: [short], 9: ["x"], 10: [q, "y"], 11: [b, "z"], 12: ["u", "v"], 13: ["w", "t"]}
    got = line_dedup.drop_shared_blocks(spark.createDataFrame([(i, "\n".join(x)) for i, x in rows], "doc_id long, text string"))
    assert {r.doc_id: r.text for r in got.collect()} == {i: "\n".join(left.get(i, x)) for i, x in rows}


def test_quality_counts_match_plain_patterns(docs, empty, texts):
    for _, text in texts:
        text = text or ""
        own = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(own[i:i + 8]) for i in range(len(own) - 7)]
        times = {w: windows.count(w) for w in set(windows)} if len(windows) < 500 else {}
        repeated = {j for i, w in enumerate(windows) if times.get(w, 0) > 1 for j in range(i, i + 8)}
        assert quality_rules.count_text(text.encode()) == (
            len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
    kept = quality_rules.keep_good(docs, tokenizer("piece_bpe_32k.model"))
    assert kept.columns == docs.columns and {1, 2, 3} <= {r.doc_id for r in kept.collect()}
    assert quality_rules.keep_good(empty, tokenizer("piece_bpe_32k.model")).count() == 0


def test_copies_of_one_text_reject_no_others(spark):
    # Made-up prose with more or fewer invented words; one text then gets a third of all rows.
    common = "the people of the town said that they would come back to see what was left of it".split()
    draw = random.Random(6)
    mixes = [[w if draw.random() < i % 20 / 40 else draw.choice(common) for w in words(100 + i, 140)] for i in range(80)]
    rows = [(i, " ".join(m), "en" if i < 40 else "de") for i, m in enumerate(mixes)]
    copies = [(1000 + i, rows[0][1], "en") for i in range(40)]
    model = tokenizer("piece_bpe_32k.model")
    alone, crowded = ({r.doc_id for r in quality_rules.keep_good(
        spark.createDataFrame(x, "doc_id long, text string, lang string"), model).collect()} for x in (rows, rows + copies))
    assert len(alone) > 70 and crowded == alone | {i for i, _, _ in copies}


def test_classifier_is_fitted_on_six_thousand_labels(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(quality_classifier.AttentionModel, "fit", lambda self, texts, labels: seen.append(len(texts)) or self)
    docs = spark.range(6500).select(F.col("id").alias("doc_id"), F.lit("a text").alias("text"))
    quality_classifier.fit_quality(docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("quality")))
    assert seen == [6000]


def test_classifier_learns_from_bad_passages():
    good = [" ".join(words(i, 150)).encode() for i in range(120)]
    bad = [g[:500] + b" ### $$$ %%%" * 30 + g[500:] for g in good[:60]]
    train = quality_classifier.AttentionModel().fit(good[:90] + bad[:45], np.array([1.0] * 90 + [0.0] * 45))
    held = train.scores(good[90:] + bad[45:])
    assert (held[:30] > 0.5).mean() > 0.9 and (held[30:] < 0.3).mean() > 0.9
    assert len(train.scores([b"", b" "])) == 2


def test_deleted_lines_are_those_of_all_common_runs(monkeypatch):
    draw = random.Random(12)
    lines = lambda: [draw.randint(1, 8) for _ in range(draw.randint(1, 14))]
    cases = [(lines(), lines()) for _ in range(3000)]
    size = {i: [1, 2, 3, 5][i % 4] for i in range(1, 9)}
    for a, b in cases:
        words_of_a, expected = [size[x] for x in a], set()
        for i in range(len(a)):
            for j in range(i + 1, len(a) + 1):
                if sum(words_of_a[i:j]) >= 5 and any(a[i:j] == b[k:k + j - i] for k in range(len(b))):
                    expected |= set(range(i, j))
        assert line_dedup.common_blocks(a, b, words_of_a, 5) == sorted(expected)
    monkeypatch.setattr(line_dedup, "align", lambda a, b: [])
    assert not any(line_dedup.common_blocks(a, b, [size[x] for x in a], 5) for a, b in cases)


def test_comparisons_grow_with_the_group_not_its_square(spark):
    # Made-up near copies of one text, of which all but two are in one component already.
    base = words(40, 120)
    def compared(n: int) -> int:
        rows = [((i, 0), 116, (0 if i > 1 else i, 0), " ".join([*base[:i % 100], f"edit{i}", *base[i % 100 + 1:]])) for i in range(n)]
        classes = spark.createDataFrame(rows, "class struct<doc_id: long, text_hash: long>, n_shingles long, component struct<doc_id: long, text_hash: long>, text string")
        return near_duplicates._sharing_rare_shingles(classes, classes, 5, 80).count()
    small, large = compared(100), compared(200)
    assert 0 < large <= 2.5 * small and large <= 2 * 200
