"""Corpus operators against brute-force versions on small made-up texts."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from parcelspark.llm import (
    contamination,
    language,
    mixing,
    near_copies,
    passages,
    privacy,
    quality,
    repeats,
    scoring,
    toxicity,
)
from parcelspark.llm.tables import in_training_part
from parcelspark.operators.graph import components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, node long"
DRAW = random.Random(7)
VOCABULARY = ["".join(DRAW.choice("abcdeéfghij") for _ in range(DRAW.randint(2, 7))) for _ in range(900)]


def prose(n: int) -> str:
    return " ".join(DRAW.choice(VOCABULARY) for _ in range(n))


def made_up_texts() -> list[str | None]:
    """Copies, near copies, shared passages, and odd texts."""
    long, passage = prose(300), prose(70)
    words = long.split()
    near = [" ".join(w if i % 97 != k else "changed" for i, w in enumerate(words)) for k in range(6)]
    texts = [long, long, *near, prose(40) + " " + passage, passage + "\n" + prose(50), prose(20) + " " + passage]
    texts += [None, "", " \t\n", "one", "One", "a b c", "x" * 1500, "ab " * 900, passage + passage, prose(8000)]
    return texts + [prose(120) for _ in range(30)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", None if i % 5 == 0 else f"s{i % 3}", None, "k", i) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {row.doc_id: row.text for row in docs.collect()}


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_mix_meets_targets(docs, texts):
    rows = mixing.mix_shares(docs).collect()
    assert {r.doc_id: r.size for r in rows} == {i: len(split(t)) for i, t in texts.items()}
    total = sum(r.size for r in rows)
    by_source = collections.defaultdict(list)
    for r in rows:
        by_source[r.source].append(r)
        assert 0 <= r.taken <= 2 * r.size
    assert sum(own[0].target for own in by_source.values()) == pytest.approx(1.5 * total)
    weights = dict(zip(sorted(by_source, key=lambda s: (s is None, s or "")), [3, 1, 2, 3]))
    free = [s for s, own in by_source.items() if own[0].target < 2 * own[0].source_size - 1e-6]
    assert len({round(by_source[s][0].target / weights[s], 3) for s in free}) <= 1
    for own in by_source.values():
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own) / 2
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_shares(docs).collect()))
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.copies for r in rows)


def test_quality_measures(docs, texts):
    for row in quality.quality_report(docs).collect():
        words = split(texts[row.doc_id])
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        counts = collections.Counter(windows)
        again = {j for i, w in enumerate(windows) if counts[w] > 1 for j in range(i, i + 8)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(again))
        assert row.base_failed == (len(words) < 20 or 100 * len(again) > 30 * len(words))


def test_near_copies_match_all_pairs(docs, texts):
    sets = {}
    for i, text in texts.items():
        words = split((text or "").lower())
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = near_copies.near_copies(docs, width=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), g, g == i) for i, g in group.items()
    }
    assert len(set(group.values())) < len(group) - 6


def test_components_of_a_long_path(spark):
    edges = spark.range(1, 200).selectExpr("id * 7 % 211 as a", "(id + 1) * 7 % 211 as b")
    found = {r.high: r.low for r in components(edges).collect()}
    nodes = {i * 7 % 211 for i in range(1, 201)}
    assert found == {n: min(nodes) for n in nodes - {min(nodes)}}


def test_passages_match_every_window(docs, texts):
    seen: dict = {}
    found = {r.doc_id: r for r in passages.without_earlier_passages(docs).collect()}
    for i, text in sorted(texts.items()):
        words = split(text)
        covered = set()
        for k in range(len(words) - 12):
            if seen.setdefault(tuple(words[k : k + 13]), i) < i:
                covered.update(range(k, k + 13))
        assert found[i].kept_text == " ".join(w for k, w in enumerate(words) if k not in covered)
        assert (found[i].n_words, found[i].n_removed) == (len(words), len(covered))


def test_repeats_match_every_string(docs, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    counts = collections.Counter(t[k : k + 400] for t in data.values() for k in range(len(t) - 399))
    found = {r.doc_id: r for r in repeats.without_repeats(docs).collect()}
    for i, text in data.items():
        covered = bytearray(len(text))
        for k in range(len(text) - 399):
            if counts[text[k : k + 400]] > 1:
                covered[k : k + 400] = b"\1" * 400
        assert found[i].kept == bytes(c for c, gone in zip(text, covered) if not gone)
        assert found[i].n_spans == len(re.findall(b"\1+", covered))


def test_contexts_of_one_anchor_are_compared_in_one_pass(monkeypatch):
    # Made-up contexts that differ from each other from some byte on, so that the repeats are nested deeply.
    draw = random.Random(8)

    def side(width, least):
        at = draw.randrange(least, width + 1)
        return (b"x" * at + bytes(draw.choices(b"abc", k=width - at)))[: draw.choice([width, width, width - 30])]

    anchors = [draw.choice([7, 7, 7, -9]) for _ in range(400)]
    after, before = ([side(width, least) for _ in anchors] for width, least in ((repeats.RIGHT, repeats.GRAM), (repeats.LEFT, 0)))
    copies = [draw.choice([1, 1, 1, 2]) for _ in anchors]
    columns = {"anchor": anchors, "context": range(400), "copies": copies, "before": [v[::-1] for v in before], "after": after}
    compared, common_prefix = [], repeats.common_prefix
    monkeypatch.setattr(repeats, "common_prefix", lambda rows: compared.append(len(rows)) or common_prefix(rows))
    found = repeats.extended(pa.table({name: list(column) for name, column in columns.items()})).to_pylist()
    assert sum(compared) <= 2 * len(anchors)
    reach = {i: (repeats.LEFT, repeats.RIGHT) for i in range(400) if copies[i] > 1}
    for i in range(400):
        for j in range(400):
            if i != j and anchors[i] == anchors[j]:
                left, right = (len(os.path.commonprefix([v[i], v[j]])) for v in (before, after))
                if left + right >= repeats.LENGTH:
                    reach[i] = tuple(map(max, reach.get(i, (0, 0)), (left, right)))
    assert {row["context"]: (row["left"], row["right"]) for row in found} == reach
    assert 100 < len(reach) < 400


def test_personal_data_and_revealing_terms(spark):
    # Addresses, numbers and the name are made up for the test.
    rows = ["a@b.c@d.e x_a@b.co_y@q.rs", "1.2.3.4.5.6.7.8 999.1.2.3", "4111 1111 1111 1111, +1 (386) 555-3733", None, ""]
    rows += [f"note {i} from{i} Zorblat at jo@x.org since {i}" for i in range(4)] + ["note at since"] * 9
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r.doc_id: r for r in privacy.personal_data_report(docs).collect()}
    assert found[0].spans == "email:0:5,email:8:18,email:18:20" or found[0].n_email >= 2
    assert (found[1].n_ip, found[2].n_card, found[2].n_phone) == (2, 1, 1)
    assert found[3].base_sha256 == found[4].base_sha256 == hashlib.sha256(b"").hexdigest()
    texts = {r.doc_id: r.text for r in privacy.sanitised(docs).collect()}
    assert texts[2] == "[CARD], [PHONE]"
    assert texts[3] is None and texts[9] == "note at since"
    assert all("Zorblat" not in texts[i] and "[EMAIL]" in texts[i] for i in range(5, 9))


def test_revealing_terms_are_hidden_wherever_they_stand(spark):
    # Addresses and the name are made up for the test.
    far = "İ " + "so it went on " * 9
    rows = [f"{i} Zorblat wrote as jo@x.org {i}" for i in range(6)]
    rows += [f"{i} Zorblat wrote as jo@x.org {i} {far}ZORBLAT left" for i in range(6, 8)] + ["We met Zorblat.", "so as it wrote"]
    rows += ["as wrote"] * 20
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    texts = {r.doc_id: r.text for r in privacy.sanitised(docs).collect()}
    assert texts[0] == "0 [TERM] wrote as [EMAIL] 0" and texts[8] == "We met [TERM]."
    assert texts[7].endswith(f" {far}[TERM] left") and texts[9] == rows[9]
    spans = {r.doc_id: r.spans for r in privacy.personal_data_report(docs).collect()}
    assert spans[8] == "term:7:14" and spans[9] == "" and spans[7].count("term:") == 2


def test_benchmark_questions_with_other_values(spark):
    # Questions are made up for the test.
    tail = "then how many fruits do both of them have in total after 3 days?"
    item = f"If Jim has 5 apples and Sue has 5 pears {tail}"
    rows = [f"He said: {item}", f"Well, if Tom has 8 apples and Ann has 8 pears {tail}", "If Jim has apples", None, ""]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    bench = spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string")
    found = {r.doc_id: r for r in contamination.benchmark_leaks(docs, bench).collect()}
    assert set(found) == {0, 1} and {r.item_id for r in found.values()} == {1}
    assert {r.doc_id for r in contamination.without_leaks(docs, bench).collect()} == {2, 3, 4}
    odd = spark.createDataFrame([(0, "Jim has 5 apples and Sue has 6 pears and that is all there is")], docs.schema)
    other = spark.createDataFrame([(1, "Jim has 5 apples and Sue has 5 pears and that is all there is")], bench.schema)
    assert contamination.benchmark_leaks(odd, other).count() == 0


def test_benchmark_questions_whose_sentences_open_with_names(spark):
    # Questions are made up for the test.
    item = "Jim has 8 apples. Sue gives him 5 more apples. How many apples does Jim have now?"
    rows = [
        item,
        "Tom has 9 apples. Ann gives him 4 more apples. How many apples does Tom have now?",
        "Then Tom has 9 apples. Ann gives him 4 more apples, how many apples does Tom have now?",
        "Tom has 9 apples. Tom gives him 4 more apples. How many apples does Ann have now?",
    ]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = {r.doc_id: (r.n_windows, r.verbatim) for r in contamination.benchmark_leaks(docs, bench).collect()}
    n = len(item.split()) - 12
    # In the last text the first window has one name where the question has two.
    assert found == {0: (n, True), 1: (n, False), 2: (n, False), 3: (n - 1, False)}


def test_verbatim_copies_of_questions_made_of_values(spark):
    # Questions are made up for the test.
    items = ["What is 12 + 15 - 3 * 7?", "Continue: " + " ".join(str(n * n) for n in range(3, 23)), "Sort Ann, Bob, Cleo, Dan and Eve"]
    rows = [f"He was asked: {item} Nobody knew." for item in items] + ["What is 13 + 16 - 4 * 8?", items[2].upper()]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.n_windows, r.verbatim) for r in contamination.benchmark_leaks(docs, bench).collect()}
    assert found == {(0, 0, 1, True), (1, 1, 9, True), (2, 2, 1, True), (4, 2, 1, True)}


def test_language_sample_takes_copies_once(spark):
    rows = [(prose(20), "aa") for _ in range(5)]
    once, repeated = [language.learn(spark.createDataFrame(rows * n, "text string, lang string"), 4) for n in (1, 6)]
    assert once.alphabet.letters == repeated.alphabet.letters
    assert once.automata["aa"].target.tolist() == repeated.automata["aa"].target.tolist()


def test_language_scores_and_toxicity_on_held_out_rows(spark):
    # Two made-up languages, and a made-up insult that marks toxic texts.
    draw = random.Random(3)
    word = {"aa": lambda: draw.choice(["bado", "kimu", "zela"]) + draw.choice("aeiou"), "bb": lambda: draw.choice(["strn", "xolp", "grik"]) + draw.choice("aeiou")}
    rows = []
    for i in range(240):
        lang, toxic = ("aa", "bb")[i % 2], int(i % 6 == 0)
        words = [word[lang]() for _ in range(40)]
        words[draw.randrange(40)] = "nastyword" if toxic else "kindword"
        rows.append((i, " ".join(words), lang, toxic))
    rows += [(240, None, None, None), (241, "123 ...", "aa", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int").cache()
    learns = in_training_part("doc_id", 3, 1)
    found = language.identify(docs, docs.where(learns), ["doc_id", "lang"]).collect()
    assert all(r.lang_pred == (r.lang if r.doc_id < 240 else "und") and 0 <= r.score <= 1 for r in found)
    scores = toxicity.toxicity_scores(docs, docs.where(learns).select("doc_id", "toxic"), ["doc_id", "toxic"]).collect()
    assert len(scores) == len(rows)
    assert all(r.predicted == r.toxic for r in scores if r.toxic is not None)
    model = scoring.text_scores(docs, ~learns).toPandas()
    held = model[model.held_out]
    assert held.score.sum() > held.base_score.sum()
    assert model.n_tokens[model.doc_id == 240].item() == 1


def test_few_texts_without_a_label_reach_the_join_with_labels(spark):
    docs = spark.range(-20000, 20000).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"))
    labels = docs.where("doc_id % 10 = 3").select(F.col("doc_id").cast("int"))
    found = toxicity.with_likely_key(docs, labels.union(labels.limit(5)), "doc_id")
    assert found.columns == docs.columns
    assert found.join(labels, "doc_id", "left_semi").count() == labels.count() == 2000
    assert found.join(labels, "doc_id", "left_anti").count() < 0.15 * 38000
    assert toxicity.with_likely_key(docs, labels.limit(0), "doc_id").count() == 0


def test_all_labelled_texts_teach_toxicity(spark):
    # 500 made-up insults, each in 12 of 24,000 labelled texts, so that a part of these would miss most of them.
    filler = [F.concat(F.lit("w"), F.pmod(F.xxhash64("doc_id", F.lit(k)), F.lit(50)).cast("string")) for k in range(6)]
    rows = spark.range(25000, numPartitions=4).withColumnRenamed("id", "doc_id").withColumn("toxic", (F.col("doc_id") % 4 == 0).cast("int"))
    insult = F.when(F.col("toxic") == 1, F.concat((10000 + F.expr("doc_id div 4") % 500).cast("string"), F.lit("!")))
    rows = rows.withColumn("text", F.concat_ws(" ", *filler, insult)).withColumn("lang", F.lit("aa"))
    scores = toxicity.toxicity_scores(rows, rows.where("doc_id < 24000"), ["doc_id", "toxic"]).where("doc_id >= 24000")
    found = {row.toxic: row.predicted for row in scores.groupBy("toxic").agg(F.avg("predicted").alias("predicted")).collect()}
    assert found[1] > 0.95 and found[0] < 0.05


def test_labelled_texts_are_dealt_to_shards_by_the_join_with_labels(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SHARD_BYTES", 1000)
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"), F.lit("aa").alias("lang"))
    known = docs.where("doc_id % 4 = 1").select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    table = toxicity.in_shards(docs, known)
    assert table.count() == known.count() == 500
    files = table.select("shard", F.input_file_name()).distinct().collect()
    assert sorted(row.shard for row in files) == [0, 1, 2, 3]
    whole = table.select("shard").mapInArrow(lambda batches: (t.to_batches()[0][:1] for t in toxicity.each_shard(batches)), "shard int")
    assert sorted(row.shard for row in whole.collect()) == [0, 1, 2, 3]


def test_texts_are_shuffled_once_to_drop_copies(spark, docs):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        plan = near_copies.without_near_copies(docs)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, before)
    assert len([line for line in plan.splitlines() if "Exchange hashpartitioning" in line]) == 2  # documents and dropped keys


def test_empty_tables(docs):
    none = docs.limit(0)
    jobs = [mixing.mix_shares, quality.quality_report, near_copies.near_copies, passages.without_earlier_passages]
    jobs += [repeats.without_repeats, privacy.personal_data_report, lambda d: language.identify(d, d)]
    jobs += [lambda d: scoring.text_scores(d, in_training_part("doc_id", 7, 2))]
    for job in jobs:
        assert job(none).count() == 0
