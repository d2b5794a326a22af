"""Corpus operators against brute-force versions on small made-up texts."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from flockrank.llm.chunk_dedup import remove_repeated_chunks
from flockrank.llm.components import connected_components
from flockrank.llm.cotraining import hash_of, quality_scores
from flockrank.llm.decontamination import benchmark_matches
from flockrank.llm.hilbert_sharding import curve_index, hilbert_shards, levels
from flockrank.llm.jaccard_join import near_duplicates
from flockrank.llm.masked_lm import VOCABULARY, contexts, pseudo_likelihood, round_places, spaced, word_shares
from flockrank.llm.perplexity import quality_rules
from flockrank.llm.source_mixing import mix_sources, repeat_documents
from flockrank.llm.suffix_dedup import remove_repeated_strings
from flockrank.llm.url_templates import url_verdicts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string"
VOWELS, CONSONANTS = "aeiou", "bdfgklmnprst"


def prose(seed, n):
    """Invented words, so that chance repeats are short."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice(CONSONANTS) + draw.choice(VOWELS) for _ in range(draw.randint(1, 4)))
    return " ".join(word() for _ in range(n))


def documents():
    """Made-up documents: copies, edited copies, a shared passage, nulls, blanks, repeated rows and a long text."""
    texts = [prose(i, 60 + 7 * i) for i in range(24)]
    passage = prose(99, 60)
    texts += [texts[3], texts[3], texts[4] + " added words here", texts[5].replace(" ", "  ", 3)]
    texts += [f"{prose(50, 80)}\n{passage}\n{prose(51, 80)}", f"{prose(52, 80)} {passage} {prose(53, 80)}"]
    texts += [None, "", " \n\t", "one two", "One two", "é" * 150, "a" * 3000, prose(7, 12_000)]
    rows = [(i, x, ("en", "de", None)[i % 3], ("a", "b", "", None, "a")[i % 5], len(x or ""), "taken name") for i, x in enumerate(texts)]
    return [*rows, rows[2], (None, prose(60, 70), "??", "a", None, None), (None, None, None, None, None, None), (8, prose(61, 70), "en", "b", 1, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_rules_count_words_and_repeats(docs, empty):
    found = {(r.doc_id, r.text): r for r in quality_rules(docs, ("doc_id", "text")).collect()}
    for doc_id, text, *_ in documents():
        own, r = words(text), found[doc_id, text]
        windows = Counter(tuple(own[i : i + 3]) for i in range(len(own) - 2))
        covered = {i + k for i in range(len(own) - 2) if windows[tuple(own[i : i + 3])] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(own), sum(map(len, own)), len(covered))
        assert r.base_failed == (len(own) < 50 or 2 * len(covered) > len(own))
        assert not (r.base_failed and r.kept)
    assert quality_rules(empty).count() == 0


def test_perplexity_band_rejects_noise(spark):
    draw = random.Random(1)
    noise = " ".join("".join(draw.choice("XQZJ#%7$") for _ in range(6)) for _ in range(80))
    rows = [(i, prose(i, 100), "en") for i in range(200)] + [(999, noise, "en")]
    found = {r.doc_id: r.kept for r in quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert not found.pop(999)
    assert all(found.values())


def test_words_with_signs_are_rejected_in_every_language(spark):
    """Texts made up for the test: a tenth has the same signs after every word, or bars between words."""
    junk = [lambda x: re.sub(r"(\w)\b", r"\1###", x), lambda x: re.sub(r"(\w)\b", r"\1&&&", x), lambda x: x.replace(" ", " | ")]
    rows = [(i, junk[i // 10 % 3](prose(i, 150)) if i % 10 == 0 else prose(i, 150), ("es", "fr")[i % 20 >= 10]) for i in range(600)]
    rows += [(1_000 + i, prose(7 if i % 4 else i, 150), "de") for i in range(200)]  # mostly copies of one text
    found = {r.doc_id: r.kept for r in quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert not any(found[i] for i in range(0, 600, 10))
    assert sum(not found[i] for i in found if i >= 1_000 or i % 10) <= 2


def test_similar_documents_share_a_component(docs, empty):
    rows = list(dict.fromkeys((r[0], r[1]) for r in documents()))
    sets = []
    for _, text in rows:
        own = words((text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))
        sets.append({tuple(own[i : i + 5]) for i in range(max(len(own) - 4, 1))} if own else set())
    parts = list(range(len(rows)))
    for i, a in enumerate(sets):
        for k, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                parts = [parts[k] if x == parts[i] else x for x in parts]
    lowest = {p: min((rows[i][0] for i, x in enumerate(parts) if x == p and rows[i][0] is not None), default=None) for p in parts}
    want = Counter((r[0], len(s), lowest[p] if s else r[0]) for r, s, p in zip(rows, sets, parts, strict=True))
    want[2, len(sets[2]), lowest[parts[2]]] += 1
    assert Counter(tuple(r) for r in near_duplicates(docs).select("doc_id", "n_shingles", "component_id").collect()) == want
    assert near_duplicates(empty).count() == 0


def test_family_near_the_threshold_loses_no_link(spark):
    """150 edited copies of one text made up for the test: about as many pairs lie below the threshold as above."""
    draw, own = random.Random(8), prose(3, 400).split()
    texts = []
    for i in range(150):
        copy = list(own)
        for at in draw.sample(range(400), 12 if i % 2 else 7):
            copy[at] = f"edit{i}x{at}"
        texts.append(copy)
    sets = [{tuple(x[i : i + 5]) for i in range(396)} for x in texts]
    parts = list(range(150))
    for i, a in enumerate(sets):
        for k, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 75 * len(a | b) and parts[i] != parts[k]:
                low, high = sorted((parts[i], parts[k]))
                parts = [low if x == high else x for x in parts]
    found = near_duplicates(spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(texts)], "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(parts)) and 1 < len(set(parts)) < 150


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(1, 30)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(21), 0), **dict.fromkeys(range(100, 130), 100)}


def test_benchmark_passages_are_found_with_edits(spark, docs):
    passage = prose(7_000, 40)
    edited = passage[:60] + "X" + passage[61:120] + passage[121:]
    rows = [(1, f"{prose(1, 90)} {passage.upper()} {prose(2, 50)}"), (2, f"{prose(3, 90)}\n{edited}"), (3, prose(4, 300)), (4, None), (5, "")]
    benchmark = spark.createDataFrame([(10, passage), (11, None), (12, "short"), (13, "")], "item_id long, text string")
    found = spark.createDataFrame(rows, "doc_id long, text string").select("doc_id", benchmark_matches(benchmark).alias("m")).collect()
    assert {r.doc_id: [x.item_id for x in r.m] for r in found} == {1: [10], 2: [10], 3: [], 4: [], 5: []}
    assert docs.filter(F.size(benchmark_matches(benchmark.limit(0))) > 0).count() == 0


def test_short_questions_and_excerpts_are_found(spark):
    """Questions and passages made up for the test; every excerpt of 125 bytes is found, wherever it begins."""
    passage = prose(7_001, 120).encode()[:400].decode()
    items = [(1, "What is the capital of Freedonia?"), (2, passage), (3, "Who am I?"), (4, "How old is the sea?")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = [(0, f"{prose(1, 40)} what is the capitol of freedonia? {prose(2, 40)}"), (1, f"{prose(3, 9_000)} How old is\nthe sea?")]
    rows += [(2, f"{prose(4, 90)} what is the price of a ticket? who am i? {prose(5, 90)}")]
    rows += [(10 + i, f"{prose(8 + i, 30)} {passage[i : i + 125]} {prose(500 + i, 30)}") for i in range(0, 275, 7)]
    found = spark.createDataFrame(rows, "doc_id long, text string").select("doc_id", benchmark_matches(benchmark).alias("m")).collect()
    assert {r.doc_id: [x.item_id for x in r.m] for r in found} == {0: [1], 1: [4], 2: [], **{i: [2] for i, _ in rows[3:]}}


def test_hilbert_curve_visits_neighbours(spark):
    cells = spark.range(512).selectExpr("id % 8 x", "id div 8 % 8 y", "id div 64 z")
    rows = cells.withColumn("h", curve_index([F.col(c) for c in "xyz"], 3)).orderBy("h").collect()
    assert [r.h for r in rows] == list(range(512))
    assert all(sum(abs(a[i] - b[i]) for i in range(3)) == 1 for a, b in zip(rows, rows[1:], strict=False))


def test_shards_have_equal_rows_and_gapless_slots(docs, empty):
    rows = hilbert_shards(docs, 8).collect()
    counts = Counter(r.shard for r in rows)
    assert len(rows) == len(documents()) and max(counts.values()) - min(counts.values()) <= 1
    assert {(r.shard, r.slot) for r in rows} == {(s, i) for s, n in counts.items() for i in range(n)}
    assert hilbert_shards(empty).count() == 0


def test_mix_reaches_its_targets(spark, empty):
    draw = random.Random(5)
    rows = [(i, "w " * draw.randint(1, 40), draw.choice(["a", "b", "c", None]), "x") for i in range(2_000)] + [(9_999, None, "d", "x")]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string, size string"))
    sums = mixed.groupBy("source").agg(F.first("target").alias("t"), F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("source_size").alias("s")).collect()
    assert all(abs(r.taken - r.t) <= 80 and r.t <= 3 * r.s for r in sums)
    assert sum(r.t for r in sums) == pytest.approx(sum(len(words(x[1])) for x in rows))
    assert repeat_documents(mixed).count() == mixed.agg(F.sum("copies")).first()[0]
    assert mix_sources(empty).count() == 0


def test_few_long_documents_do_not_miss_the_target(spark):
    """Sources of 40 documents, some very long, a source without words, and a blank table; reruns draw alike."""
    draw = random.Random(6)
    rows = [(i, "w " * int(4 ** draw.uniform(0, 6)), f"s{i % 9}") for i in range(360)] + [(900, " ", "t"), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mix_sources(docs).collect()
    again = mix_sources(docs.repartition(5, "text")).collect()
    assert sorted((r.doc_id or -1, r.copies) for r in found) == sorted((r.doc_id or -1, r.copies) for r in again)
    for source in {r.source for r in found}:
        own = [r for r in found if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= max(r.size for r in own)
        assert {r.copies - int(own[0].target / max(own[0].source_size, 1)) for r in own} <= {0, 1}


def covered(rows, length):
    """Bytes under strings of ``length`` that start earlier, by document."""
    seen, marks = set(), {}
    for doc_id, text in sorted(rows):
        own = marks[doc_id] = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if text[i : i + length] in seen:
                own[i : i + length] = b"\1" * length
            seen.add(text[i : i + length])
    return marks


def test_repeated_strings_are_removed_exactly(spark, empty):
    rows = [(r[0], r[1]) for r in documents()[:38] if r[0] is not None and len(r[1] or "") < 10_000]
    data = {i: (x or "").encode() for i, x in rows}
    marks = covered(data.items(), 100)
    for r in remove_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        text, mark = data[r.doc_id], marks[r.doc_id]
        kept = bytes(c for c, m in zip(text, mark, strict=True) if not m)
        assert (r.n_bytes, r.n_removed, r.kept_sha256) == (len(text), sum(mark), hashlib.sha256(kept).hexdigest())
        assert r.n_spans == len([x for x in bytes(mark).split(b"\0") if x])
    assert remove_repeated_strings(empty).count() == 0


def test_chunks_remove_what_occurred_before(docs, empty):
    found = {(r.doc_id, r.n_bytes): r for r in remove_repeated_chunks(docs).collect()}
    texts = {r[0]: r[1] for r in documents()[:38]}
    get = lambda i: found[i, len((texts[i] or "").encode())]
    assert get(24).text == get(25).text == "" and get(3).text == texts[3]
    assert get(28).n_removed == 0 and get(29).n_removed > 150
    assert all(get(i).n_removed == 0 for i in range(24))
    assert remove_repeated_chunks(empty).count() == 0


def test_url_rules_and_templates(spark):
    bad = [(i, f"http://a.net/shop/{i}") for i in range(40)]
    good = [(100 + i, f"http://a.net/news/{i}.html?x=1") for i in range(40)]
    odd = [(200, None), (201, "no scheme"), (202, "http://X.Org"), (203, "HTTP://B.example.org/es/1#a/b"), (203, "HTTP://B.example.org/es/1#a/b")]
    rules = {"a.net/shop/1": "block", "a.net/news/1": "allow", "org/": "allow", "example.org/es/": "block"}
    pages = spark.createDataFrame(bad + good + odd, "page_id long, url string")
    found = {r.page_id: r for r in url_verdicts(pages, rules).collect()}
    assert {found[i].verdict for i, _ in bad} == {"block"} and {found[i].verdict for i, _ in good} == {"allow"}
    assert (found[202].host, found[202].path, found[202].rule) == ("x.org", "", None)
    assert (found[203].host, found[203].rule, found[203].verdict) == ("b.example.org", "example.org/es/", "block")
    assert found[200].host == found[201].path == ""
    assert url_verdicts(pages, rules).count() == len(bad + good + odd) and url_verdicts(pages.limit(0), rules).count() == 0


def test_small_sections_keep_their_own_labels(spark):
    """25 equal sections with labelled and undecided pages; all labels of five sections are blocked."""
    pages = [(s * 100 + i, f"http://a.net/part{s}/{'xy'[i % 2]}{i}") for s in range(25) for i in range(40)]
    rules = {f"a.net/part{s}/x": "block" if s % 5 == 0 else "allow" for s in range(25)}
    found = url_verdicts(spark.createDataFrame(pages, "page_id long, url string"), rules).collect()
    assert all(r.verdict == ("block" if r.page_id // 100 % 5 == 0 else "allow") for r in found)


def test_names_with_equal_starts_are_different_features():
    long = "source=https://crawl.example/" + "a" * 60
    assert len({hash_of(long + x) for x in ("", "b", "c", "b" * 64)}) == 4


def test_cotraining_finds_marked_documents(spark, docs, empty):
    rows = [(i, prose(i, 80) + (" grunk snarf" if i % 4 == 0 else ""), "en", f"s{i % 4 == 0}" if i % 5 else "s", 0) for i in range(800)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.range(0, 800, 3).selectExpr("id doc_id", "int(id % 4 != 0) label")
    held_out = quality_scores(table, labels).filter("doc_id % 3 != 0").collect()
    assert sum(r.kept == (r.doc_id % 4 != 0) for r in held_out) >= 0.95 * len(held_out)
    alike = quality_scores(docs, labels.filter("label = 1"))
    assert {r.score for r in alike.collect()} == {0.5} and quality_scores(empty, labels).count() == 0


def test_masked_model_prefers_ordered_text(spark, docs, empty):
    sentence = "the cat sat on the mat and the dog lay by the door".split()
    shuffled = random.Random(2).sample(sentence * 10, 120)
    rows = [(i, " ".join(sentence * 10)) for i in range(300)] + [(1_000, " ".join(shuffled))]
    found = {r.doc_id: r for r in pseudo_likelihood(spark.createDataFrame(rows, "doc_id long, text string").repartition(2)).collect()}
    assert found[0].mean_log_likelihood > found[1_000].mean_log_likelihood + 0.5
    odd = pseudo_likelihood(docs).filter("text is null or trim(text) = ''").collect()
    assert odd and all((r.n_tokens, r.log_likelihood, r.mean_log_likelihood) == (0, 0, None) for r in odd if not words(r.text))
    assert pseudo_likelihood(empty).count() == 0


def test_masked_model_trains_on_every_word():
    for n in (0, 1, 7, 1_000):
        assert np.sort(np.concatenate([round_places(n, i, 2) for i in range(2)])).tolist() == list(range(n))


def test_frequent_words_do_not_depend_on_partitions(spark):
    """A word that is rare in each of four partitions, but the most frequent one in all."""
    rows = [(" ".join([f"w{k}x{i}" for i in range(7_000)] * 2 + ["everywhere"]),) for k in range(4)]
    texts = spark.createDataFrame(rows, "text string")
    one, four = word_shares(texts.coalesce(1))[0], word_shares(texts.repartitionByRange(4, "text"))[0]
    assert len(one) == 768 and one.tolist() == four.tolist()


def test_words_that_all_tie_are_known(spark):
    texts = spark.range(140).selectExpr("array_join(transform(sequence(0, 999), x -> concat('w', id, 'x', x)), ' ') text")
    frequent, (known, *_) = word_shares(texts)
    assert len(frequent) == 768 and 130_000 < len(known) + 768 <= 131_500


def test_masked_model_looks_no_further_than_the_text():
    tokens, first = np.arange(1, 7), np.array([0, 2, 2, 6])  # the second text is empty
    apart, places = spaced(tokens, first)
    none = VOCABULARY
    assert contexts(apart, places).T.tolist() == [
        [none, none, none, 2, none, none], [none, none, 1, none, none, none],
        [none, none, none, 4, 5, 6], [none, none, 3, 5, 6, none], [none, 3, 4, 6, none, none], [3, 4, 5, none, none, none],
    ]


def test_masked_model_tells_rare_words_from_gibberish(spark):
    """Both texts are made up and have the same word endings; one has words that other texts hold too."""
    draw = random.Random(4)
    rare = list(dict.fromkeys(prose(1, 3_000).split()))
    rare = [x for x in rare if len(x) > 5]
    rows = [(i, " ".join(draw.sample(rare, 200))) for i in range(60)]
    real = draw.sample(rare, 200)
    rows += [(100, " ".join(real)), (101, " ".join("".join(draw.choice("xqzjvw") for _ in x[:-2]) + x[-2:] for x in real))]
    found = {r.doc_id: r.mean_log_likelihood for r in pseudo_likelihood(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[100] > found[101] + 2


def test_shards_cover_narrow_ranges(spark):
    """Each of 8 shards holds a small part of the pairs of language and length that occur."""
    rows = [(i, "abcdefgh"[i % 8], i * 7919 % 4096) for i in range(4096)]
    placed = hilbert_shards(spark.createDataFrame(rows, "doc_id long, lang string, n_chars long"), 8, ("lang", "n_chars"))
    boxes = placed.groupBy("shard").agg(F.count_distinct("lang").alias("langs"), (F.max("n_chars") - F.min("n_chars")).alias("span")).collect()
    assert len(boxes) == 8 and sum(b.langs * b.span for b in boxes) < 0.4 * 8 * 8 * 4096


def test_long_common_starts_are_told_apart(spark):
    rows = [(i, f"https://crawl.example/part_{'abc'[i % 3]}", None if i % 5 else "de") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string")
    level, lang = levels(docs, ("source", "lang"), 5, ("doc_id",))
    found = {(r.source, r.level) for r in docs.select("source", level.alias("level")).collect()}
    assert len(found) == 3 and [x for _, x in sorted(found)] == sorted({x for _, x in found})
    assert {r[0] for r in docs.where("lang is null").select(lang).collect()} == {0}


@pytest.mark.parametrize("rows", [200, 0])
def test_pipeline_takes_columns_of_any_name(spark, tmp_path, rows):
    """Made-up documents whose further columns have the names that the stages add; nulls and repeated rows among them."""
    texts = [prose(i, 80 + i % 50) for i in range(rows)]
    made = [(i, t, ("en", None)[i % 9 == 0], ("a", "b", None)[i % 3], len(t), i, None, f"k{i}") for i, t in enumerate(texts)]
    made += (made[:4] + [(None, None, None, None, None, None, None, None)]) * bool(rows)
    names = "doc_id long, text string, lang string, source string, n_chars long, size long, n_words string, kept string"
    spark.createDataFrame(made, names).write.parquet(f"{tmp_path}/documents.parquet")
    leaked = " ".join(texts[7].split()[5:60]) if rows else prose(0, 50)
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns[:8] == [x.split()[0] for x in names.split(", ")] and {*result.columns[8:]} == {"slot", "shard"}
    found = result.collect()
    given = {r[0]: r for r in made}
    assert all(tuple(r)[:8] == given[r.doc_id] for r in found)
    assert bool(found) == bool(rows) and 7 not in {r.doc_id for r in found}


def test_pipeline_stages_keep_the_columns(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
    once = corpus_pipeline.drop_near_duplicates(spark, docs.union(docs), folder)
    assert once.count() == near_duplicates(docs).select("component_id").distinct().count()
