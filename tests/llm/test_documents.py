"""Document operators on small made-up tables, odd rows included."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tokenizers

from corate.llm import decontamination, language, near_duplicates, ngram_model, packing, personal_data, sharding, toxicity
from corate.llm.sampling import labelled_sample

#: Columns beyond those that the operators read; some have the names of result or helper columns.
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score double, digest long, shard string, words string"

ODD_TEXTS = [None, "", "  \n\t", "one", "!!! ??? 123", "Ünï çödé", "a" * 200_000, "word " * 30_000, "same text here for you all", "same text here for you all"]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, None, None, None, None, None, None, None) for i, t in enumerate(texts)], COLUMNS).repartition(3)


def ranks_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def model_scores(docs):
    model = ngram_model.train_model(docs)
    rows = ngram_model.score_documents(docs, model).collect()
    model.store.delete()
    return rows


#: One row per document from each of these.
OPERATORS = {
    "near duplicates": lambda docs: near_duplicates.near_duplicate_groups(docs).collect(),
    "personal data": lambda docs: personal_data.find_personal_data(docs, personal_data.train_on_documents(docs)).collect(),
    "redaction": lambda docs: personal_data.redact_documents(docs, personal_data.train_on_documents(docs)).collect(),
    "language": lambda docs: language.identify_languages(docs, language.train_on_documents(docs)).collect(),
    "scores": model_scores,
    "toxicity": lambda docs: toxicity.score_toxicity(docs, docs.selectExpr("doc_id", "cast(null as int) as toxic")).collect(),
    "shards": lambda docs: sharding.shard_places(docs, 3, 2).collect(),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(spark, name):
    assert sorted(r["doc_id"] for r in OPERATORS[name](documents(spark, ODD_TEXTS))) == list(range(len(ODD_TEXTS)))
    assert OPERATORS[name](documents(spark, ["x"]).where("doc_id < 0")) == []


@pytest.mark.parametrize("name", [*OPERATORS, "known languages"])
def test_null_ids_repeated_rows_and_clashing_names(spark, name):
    text = "the host near the river answers at 10.0.0.1 all day long"
    rows = [(None, text, "en", "x"), (None, text, None, None), (1, text, "en", None), (2, None, None, None), (3, text + " now", "en", "y"), (3, text + " now", "en", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, has_letter string")
    operators = OPERATORS | {"known languages": lambda docs: language.keep_known_languages(docs, language.train_on_documents(docs)).collect()}
    kept = [None, None, 1, 3, 3] if name == "known languages" else [None, None, 1, 2, 3, 3]
    assert sorted((r["doc_id"] for r in operators[name](docs)), key=lambda i: i or 0) == kept


def test_near_duplicates_match_direct_comparison(spark):
    chance = random.Random(0)
    texts = list(ODD_TEXTS)
    for _ in range(12):
        base = [f"w{chance.randrange(500)}" for _ in range(chance.choice([3, 40, 150]))]
        for _ in range(chance.randrange(1, 8)):
            copy = list(base)
            for _ in range(chance.randrange(4)):
                copy[chance.randrange(len(copy))] = f"x{chance.randrange(10**6)}"
            texts.append(" ".join(copy))

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()

    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    rows = {r["doc_id"]: r for r in near_duplicates.near_duplicate_groups(documents(spark, texts)).collect()}
    assert [rows[i]["component_id"] for i in range(len(texts))] == group
    assert [rows[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]


def test_benchmark_texts_are_found_with_replaced_words(spark):
    chance = random.Random(1)
    words = [f"w{i}" for i in range(2000)]
    items = [chance.sample(words, n) for n in (14, 20, 40)]
    changed = list(items[2])
    for i in (5, 13, 22, 31):
        changed[i] = "other"
    filler = chance.sample(words, 200)
    texts = [*ODD_TEXTS, " ".join(filler), " ".join(filler[:50] + changed + filler[50:]), " ".join(items[0]).upper(), " ".join(items[1][:6] + filler)]
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(7, None), (8, ""), (9, "too short")], "item_id long, text string")
    found = decontamination.find_contamination(documents(spark, texts), benchmark)
    first = len(ODD_TEXTS) + 1
    assert {(r["doc_id"], r["item_id"], r["first_word"]) for r in found.collect()} == {(first, 2, 50), (first + 1, 0, 0)}
    assert decontamination.find_contamination(documents(spark, texts), benchmark.where("item_id < 0")).count() == 0


def test_short_benchmark_texts_are_found_as_they_are(spark):
    items = [(0, "What is it?"), (1, "the cat sat on it"), (2, "yes"), (3, "one two three four five six seven"), (None, "one two three"), (1, "the cat sat on it")]
    texts = ["so what IS it? yes", "yes", "the cat sat on them", "a the cat sat on it the cat sat on it", "one two three four five six seven", None, "what is"]
    found = decontamination.find_contamination(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"], r["first_word"], r["n_words"]) for r in found.collect()) == [(0, 0, 1, 3), (1, 2, 0, 1), (3, 1, 1, 5), (4, 3, 0, 7)]


def test_personal_data_is_found_and_repeated_numbers_follow():
    # Made-up addresses and numbers.
    text = "Mail a.b@mail.example.com or +1 (555) 555-0100, host 10.0.0.255 not 10.0.0.256; card 4111 1111 1111 1111."
    spans = personal_data.pattern_spans(text)
    assert [text[a:b] for a, b, _ in spans] == ["a.b@mail.example.com", "10.0.0.255", "4111 1111 1111 1111", "+1 (555) 555-0100"]
    assert personal_data.redacted(text, spans) == "Mail <email> or <phone>, host <ip> not 10.0.0.256; card <card>."
    assert personal_data.pattern_spans(f"{'0' * 5000}1.2.3.4 and 1.2.3.{'9' * 5000}") == [(0, 5007, 1)]

    def card(body):
        return next(f"{body}{d}" for d in range(10) if personal_data.passes_luhn(f"{body}{d}"))

    chance = random.Random(7)
    texts = [f"{chance.choice(['pay with', 'use', 'take'])} card {card(chance.randrange(10**14, 10**15))} in room {chance.randrange(99)} or order {chance.randrange(10**15, 10**16)} now" for _ in range(400)]
    field = personal_data.fit_field(texts)
    known = card(411111111111111)
    repeated = f"card {known} again {known[:4]}.{known[4:8]}.{known[8:12]}.{known[12:]}! room 12, order 1234567812345678 or 5555.6666.7777.8888"
    (base, every), = personal_data.all_spans([repeated], field)
    assert [repeated[a:b] for a, b, _ in base] == [known]
    assert [repeated[a:b] for a, b, _ in every] == [known, f"{known[:4]}.{known[4:8]}.{known[8:12]}.{known[12:]}"]


def test_languages_switch_within_a_text():
    english, german = "the house and the garden with this thing".split(), "das haus und der garten mit dieser sache".split()
    chance = random.Random(2)
    texts = [" ".join(chance.choices(words, k=60)) for words in (english, german) for _ in range(20)]
    model = language.fit_language_model(texts, ["en"] * 20 + ["de"] * 20)
    assert model.label_words(" ".join(english + german)) == ["en"] * 8 + ["de"] * 8
    assert model.label_words(" ".join(english * 60)) == ["en"] * 480


def test_samples_of_a_very_common_label_are_not_empty(spark):
    rows = spark.range(40_000_000).selectExpr("id", "'en' as lang")
    assert 10 < labelled_sample(rows, "id", "lang", 30).count() < 60


@pytest.mark.parametrize("order", [2, 3, 4])
def test_model_scores_match_the_formulas(spark, order):
    chance = random.Random(3)
    texts = [" ".join(chance.choices("a b c d e f g".split(), [9, 5, 3, 2, 2, 1, 1], k=chance.randrange(12))) for _ in range(90)]
    docs = documents(spark, texts)
    model = ngram_model.train_model(docs.where("doc_id < 70"), order)
    rows = ngram_model.score_documents(docs, model).collect()
    model.store.delete()
    tokens = [["<s>"] * (order - 1) + [*t.split(), "</s>"] for t in texts]
    counts = {order: Counter(tuple(t[i - order + 1 : i + 1]) for t in tokens[:70] for i in range(order - 1, len(t)))}
    for k in range(order - 1, 0, -1):
        counts[k] = Counter(gram[1:] for gram in counts[k + 1])  # once for each different word before it
    cuts = {k: ngram_model.discounts(*(sum(v == i for v in c.values()) for i in (1, 2, 3, 4))) for k, c in counts.items()}

    def probability(gram):
        if not gram:
            return 1 / (len(counts[1]) + 1)
        found, cut = counts[len(gram)], cuts[len(gram)]
        context = {g: v for g, v in found.items() if g[:-1] == gram[:-1]}
        if not context:
            return probability(gram[1:])
        left = sum(cut[min(v, 3)] for v in context.values())
        return (max(found[gram] - cut[min(found[gram], 3)], 0) + left * probability(gram[1:])) / sum(context.values())

    for row in rows:
        t = tokens[row["doc_id"]]
        assert row["score"] == pytest.approx(sum(math.log10(probability(tuple(t[i - order + 1 : i + 1]))) for i in range(order - 1, len(t))))


def test_frequent_contexts_are_not_added_up_again_for_each_text(spark, monkeypatch):
    texts = [f"a b w{i}" for i in range(300) for _ in range(1 + i % 4)] + ["c d e", "c d f", "c d f"]
    model = ngram_model.train_model(documents(spark, texts))

    def context(pair):
        tokens, first = ngram_model._tokens(pa.array([pair]))
        words, _ = model.find(1, tokens)
        return model.find(2, model.keys(2, model.contexts(2, words, first), words))[0][1]

    monkeypatch.setattr(ngram_model, "_statistics", None)
    found = model.context_statistics(3, np.array([context("a b"), context("c d"), context("a b"), context("b a")]))
    model.store.delete()
    assert found.tolist() == [[750, 75, 75, 150], [3, 1, 1, 0], [750, 75, 75, 150], [0, 0, 0, 0]]


def test_ids_are_those_of_the_vocabulary_file():
    whole = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    mark = "<|endoftext|>"  # scraped texts hold it; these are made up for the test
    for text in (mark, f"one {mark} two", f"one  {mark}\n\n two{mark}{mark}  ", f"a <|endoftext |> b {mark[:-1]}", "it's  12 é\n", f"{' ' * 3000}a{' ' * 1000}{mark}{' ' * 1001}b", " \t" * 200_000 + "c", " " * 500_000):
        assert packing.token_ids(text, ranks_file()).tolist() == [*whole.encode(text).ids, packing.END_TOKEN]


def test_packing_is_an_exact_round_trip(spark):
    chance = random.Random(4)
    texts = [*ODD_TEXTS, *(" ".join(chance.choices(["alpha", "beta", "12", "é"], k=chance.randrange(60))) for _ in range(80))]
    rows = packing.pack_documents(documents(spark, texts), ranks_file(), limit=64).collect()
    ids = {i: packing.token_ids(t or "", ranks_file()) for i, t in enumerate(texts)}
    bins = {}
    for r in rows:
        assert zlib.crc32(ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]) == r["ids_crc32"]
        bins.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert sum(r["length"] for r in rows) == sum(map(len, ids.values()))
    for places in bins.values():
        places.sort()
        assert [p for p, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 64
    assert len(bins) <= sum(map(len, ids.values())) // 64 + 4
    assert packing.pack_documents(documents(spark, ["x"]).where("doc_id < 0"), ranks_file()).count() == 0


def test_sequences_that_nothing_fills_stay_spread_over_tasks(spark):
    docs = documents(spark, ["alpha " * 20] * 300 + ["alpha"] * 2)
    length = len(packing.token_ids("alpha " * 20, ranks_file()))
    rows = packing.pack_documents(docs, ranks_file(), limit=2 * length - 1).collect()
    tasks = Counter(s >> 33 for s in {r["sequence_id"] for r in rows})  # the upper bits number the partition
    assert sum(tasks.values()) == 300 and max(tasks.values()) < 150


def test_shards_only_grow_into_the_new_one(spark):
    rows = sharding.shard_places(documents(spark, ["t"] * 500), 5, 3).collect()
    assert all(r["grown_shard"] in (r["shard"], 5) for r in rows)
    for shard in range(5):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots))) and 60 < len(slots) < 140


def test_toxicity_learns_the_words_of_toxic_texts(spark):
    chance = random.Random(5)
    plain = [f"w{i}" for i in range(60)]
    texts, labels = [], []
    for i in range(400):
        toxic = i % 4 == 0
        texts.append(" ".join(chance.choices(plain, k=30) + ["You", "f00lish!"] * (2 * toxic)))  # a made-up insult
        labels.append((i, int(toxic)))
    scores = toxicity.score_toxicity(documents(spark, texts), spark.createDataFrame(labels[:300], "doc_id long, toxic int")).collect()
    assert all((r["score"] >= 0.5) == (r["doc_id"] % 4 == 0) for r in scores if r["doc_id"] >= 300)
    few = spark.createDataFrame([(1, 0), (4, 1), (None, 1), (5, None)], "doc_id long, toxic int")
    assert {r["score"] for r in toxicity.score_toxicity(documents(spark, texts[:9]), few).collect()} == {2 / 3}


def test_rare_toxic_texts_are_learned_from_a_sample(spark):
    chance = random.Random(6)
    bad = set(range(0, 1000, 50))
    texts = [" ".join(chance.choices([f"w{i}" for i in range(60)], k=30) + ["you", "f00lish!"] * (2 * (i in bad))) for i in range(1000)]  # a made-up insult
    labels = spark.createDataFrame([(i, int(i in bad)) for i in range(700)], "doc_id long, toxic int")
    scores = toxicity.score_toxicity(documents(spark, texts), labels, tree_rows=20).collect()
    assert {r["doc_id"] for r in scores if r["score"] >= 0.5} == bad
    assert sum(r["score"] for r in scores) == pytest.approx(len(bad), abs=5)  # a score is a probability
