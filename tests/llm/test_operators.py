"""Each operator against a brute-force version, an exact round trip or held-out accuracy, odd rows included."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from swipeworks.llm import (
    decontaminate,
    html_text,
    language,
    mixing,
    nearest,
    pseudo_likelihood,
    repeats,
    simhash,
    surrogates,
    token_store,
)
from swipeworks.llm.queries import tokenizer_json
from swipeworks.session import scratch_path

SCHEMA = "doc_id bigint, text string, lang string, source string, score double, leaks string, n int"


def sentence(seed, words, vocabulary=400):
    random = np.random.default_rng(seed)
    return " ".join(f"w{x}" for x in random.integers(0, vocabulary, words))


@pytest.fixture(scope="module")
def texts():
    long = sentence(1, 20_000)
    passage = sentence(2, 60)
    return {0: sentence(3, 80), 1: sentence(3, 80), 2: None, 3: "", 4: " \t\n", 5: long, 6: sentence(3, 80) + " end",
            7: "Ünï " + passage + " tail", 8: "other " + passage, 9: "a b, Don't \"quote.\" e\u0301. e.\u0301 ΟΔΟΣ. x--! 3.5%, 'tis ... it's' ²! 7), ½?", 10: "x" * 450, 11: "!?", 12: sentence(4, 300)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Small documents beside columns whose names the operators also use."""
    rows = [(i, t, "en" if i % 2 else None, "ab"[i % 2] if i % 5 else None, 1.0, "old", 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


@pytest.mark.parametrize("top", [2, 300, 50_000, 2 ** 32 - 1])
def test_blocks_round_trip(top):
    random = np.random.default_rng(top)
    ids = random.integers(0, 200, 4096).astype(np.uint32)
    ids[random.integers(0, 4096, 40)] = top
    for part in (ids, ids[:1], ids[:77], np.full(9, top, np.uint32)):
        assert (token_store.unpack_block(b"??" + token_store.pack_block(part), 2) == part).all()


@pytest.mark.parametrize("words_apart", [True, False])
def test_token_store(spark, docs, empty, texts, words_apart):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(tokenizer_json())
    path = scratch_path(spark, "tokens")
    token_store.write_tokens(docs.repartition(3), path, tokenizer_json(), 1, words_apart)
    found, start = by_id(token_store.read_tokens(spark, path)), 0
    for i, text in sorted(texts.items()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (found[i]["start"], found[i]["n_tokens"]) == (start, len(ids))
        assert np.frombuffer(found[i]["ids"], "<u4").tolist() == ids
        start += len(ids)
    token_store.write_tokens(empty, path + "-empty", tokenizer_json(), 1)
    assert token_store.read_tokens(spark, path + "-empty").count() == 0


def test_fingerprints_and_components(spark, docs, empty):
    from xxhash import xxh64_intdigest
    found = by_id(simhash.near_duplicates(docs))
    words = "W1 b c d".lower().split()
    counts = [sum(xxh64_intdigest(" ".join(words[i:i + 3]), 42) >> b & 1 for i in range(2)) for b in range(64)]
    assert simhash.fingerprint("W1  b\tc d") == sum(1 << b for b, c in enumerate(counts) if c > 1)
    assert found[0]["component_id"] == found[1]["component_id"] == 0
    assert {found[i]["component_id"] for i in (2, 3, 4)} == {2} and found[2]["fingerprint"] == 0
    assert simhash.near_duplicates(empty).count() == 0


def test_near_pairs_match_brute_force(spark):
    random = np.random.default_rng(5)
    base = random.integers(0, 1 << 63, 300, np.uint64)
    near = [x ^ (np.uint64(1) << np.uint64(a)) ^ (np.uint64(1) << np.uint64(b))
            for x, (a, b) in zip(base, random.integers(0, 64, (300, 2)))]
    values = np.unique(np.concatenate([base, np.array(near + [0, 1, 3, 7, 2 ** 64 - 1], np.uint64)])).view(np.int64)
    prints = spark.createDataFrame([(int(x),) for x in values], "fingerprint bigint")
    found = {tuple(sorted(r)) for r in simhash.near_pairs(prints).collect()}
    wanted = {tuple(sorted((int(a), int(b)))) for i, a in enumerate(values) for b in values[i + 1:]
              if int(np.bitwise_count((a ^ b).view(np.uint64))) <= 2}
    assert found == wanted and len(found) >= 250


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(10, 60)] + [(100, 101), (5, 5)], "a bigint, b bigint")
    found = {r["node"]: r["component"] for r in simhash.components(links).collect()}
    assert found == {**{i: 10 for i in range(10, 61)}, 100: 100, 101: 100}


def test_near_duplicates_pass_no_table_through_the_driver(spark, monkeypatch):
    """Files of links are small for what they hold, so their size must not lead to a broadcast."""
    plans, write = [], simhash.store

    def noted(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, name)
    monkeypatch.setattr(simhash, "store", noted)
    docs = spark.createDataFrame([(i, f"one two three four five {i // 2}") for i in range(20)], "doc_id bigint, text string")
    found = simhash.near_duplicates(docs)
    plans.append(found._jdf.queryExecution().executedPlan().toString())
    assert found.count() == 20 and any("Join" in p for p in plans)
    assert not any("Broadcast" in p for p in plans)


def test_leaked_items_with_edits(spark, docs, empty):
    item = sentence(9, 40, 5000).split()
    edited = item[:7] + ["new"] + item[7:20] + item[21:30] + ["other"] + item[31:]
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, ""), (4, "a b"), (5, sentence(10, 30))], "item_id bigint, text string")
    rows = [(0, "before " * 9 + " ".join(item).upper() + "!"), (1, "x y z " + ", ".join(edited) + " end"),
            (2, " ".join(item[:20])), (3, None), (4, " ".join(item[:20]) + " " + sentence(11, 20, 5000))]
    found = decontaminate.leaked_items(spark.createDataFrame(rows, "doc_id bigint, text string"), items).collect()
    assert sorted((r["doc_id"], r["item_id"], r["first_word"], r["edits"]) for r in found) == [(0, 1, 9, 0), (1, 1, 3, 3)]
    flagged = decontaminate.flag_leaks(docs, items)
    assert flagged.count() == docs.count() and set(flagged.columns) == set(docs.columns)
    assert decontaminate.leaked_items(empty, items).count() == 0
    assert decontaminate.leaked_items(docs, items.where("false")).count() == 0


@pytest.mark.parametrize("size", [60, 250])
def test_long_items_with_all_allowed_edits(spark, size):
    """The edited copies are made up for the test."""
    random, rows = np.random.default_rng(size), []
    item = sentence(size, size, 10 ** 6).split()
    for i in range(200):
        copy = list(item)
        for at in random.choice(size, size // 5, replace=False):
            copy[at] = f"new{at}"
        rows.append((i, "before it " + " ".join(copy) + " and after"))
    items = spark.createDataFrame([(1, " ".join(item))], "item_id bigint, text string")
    assert decontaminate.leaked_items(spark.createDataFrame(rows, "doc_id bigint, text string"), items).count() >= 194


def test_leaks_in_some_batches_of_a_task(spark):
    item = sentence(9, 40, 5000)
    rows = [(i, item if i % 2 else "clean text without any item") for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)
    items = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "1")
    try:
        found = decontaminate.leaked_items(docs, items).collect()
    finally:
        spark.conf.set(size, before)
    assert sorted(r["doc_id"] for r in found) == [1, 3, 5]


def test_edit_distance_matches_simple_table():
    random = np.random.default_rng(2)
    for _ in range(60):
        a, b = random.integers(0, 4, random.integers(1, 9)), random.integers(0, 4, random.integers(0, 14))
        cost = np.zeros((len(a) + 1, len(b) + 1), int)
        cost[:, 0] = range(len(a) + 1)
        for i in range(len(a)):
            for j in range(len(b)):
                cost[i + 1, j + 1] = min(cost[i, j] + (a[i] != b[j]), cost[i, j + 1] + 1, cost[i + 1, j] + 1)
        assert decontaminate.edit_distance(a, b)[0] == cost[-1].min()


def test_top_k_matches_brute_force(spark):
    random = np.random.default_rng(1)
    x = random.integers(-20, 21, (300, 40))
    x[50:90] = x[7]
    rows = [(i, v.tolist()) for i, v in enumerate(x.astype(float))] + [(900, None), (901, []), (902, [1.0, None]), (903, [2.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").repartition(5)
    found = nearest.top_k(table.where("vec_id % 7 = 0"), table, 5).collect()
    for q in range(0, 300, 7):
        score = x @ x[q]
        best = [i for i in np.lexsort((np.arange(300), -score)) if i != q][:5]
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q)
        assert own == [(n, i, score[i]) for n, i in enumerate(best, 1)]
    assert nearest.top_k(table.where("false"), table, 5).count() == 0


def test_surrogates(spark, docs, empty):
    """All personal data here is made up for the test."""
    rows = [(1, "Write to Ann.Lee@corp.example or ann.lee@corp.example, call +1 (212) 555-0101!"),
            (2, "212-555-0101 and 10.1.2.3; card 4111 1111 1111 1111, id 078-05-1120."), (3, None), (4, "Nothing 12 here."),
            (5, "Frau Eva Braun-Weiss und Herr Schmidt trafen господин Иванов."),
            *[(10 + i, f"+1 (300) 555-{i:04d}") for i in range(300)]]
    found = by_id(surrogates.replace_entities(spark.createDataFrame(rows, "doc_id int, text string"), "key"))
    emails = re.findall(r"\S+@[\w.]+\w", found[1]["text"])
    assert len(set(emails)) == 1 and "lee" not in found[1]["text"].lower() and found[1]["n_replaced"] == 3
    number = re.sub(r"\D", "", found[1]["text"].split("call +1")[1])
    assert re.sub(r"\D", "", found[2]["text"].split(" and ")[0]) == number != "2125550101"
    assert re.fullmatch(r"\d{3}-\d{3}-\d{4} and 10\.\d+\.\d+\.\d+; card 4\d{3}( \d{4}){3}, id \d{3}-\d\d-\d{4}\.", found[2]["text"])
    assert found[3]["text"] is None and found[4]["text"] == "Nothing 12 here." and found[4]["n_replaced"] == 0
    assert re.fullmatch(r"Frau (Anna|Clara|Elena|Julia|Laura|Maria|Nina|Sofia) \w+ und Herr \w+ trafen господин [А-я]+\.", found[5]["text"])
    originals = {r[1] for r in rows[5:]}
    drawn = {found[10 + i]["text"] for i in range(300)}
    assert len(drawn) == 300 and not drawn & originals
    assert surrogates.replace_entities(empty, "key").count() == 0
    assert surrogates.replace_entities(docs, "key").count() == docs.count()


def test_secrets_in_either_case(spark):
    """The secrets are made up for the test."""
    secret = "9233a8ec" * 5
    rows = [(1, f"token = {secret}."), (2, f"TOKEN = {secret.upper()}."), (3, f"Token = {secret[:9].upper()}{secret[9:]}.")]
    found = by_id(surrogates.replace_entities(spark.createDataFrame(rows, "doc_id int, text string"), "key"))
    new = re.fullmatch(r"token = ([0-9a-f]{40})\.", found[1]["text"])[1]
    assert new != secret and found[2]["text"] == f"TOKEN = {new.upper()}." and found[3]["text"] == f"Token = {new}."


def test_surnames_do_not_run_out(spark, monkeypatch):
    """With two syllables there are 16 surnames of four; the originals are made up for the test."""
    monkeypatch.setitem(surrogates.SYLLABLES, "latin", ["ba", "den"])
    forms = spark.createDataFrame([("name", f"Smith{i}", False) for i in range(40)], "kind string, form string, female boolean")
    assert len({r["drawn"] for r in surrogates.assign(forms, "key").collect()}) == 40


def test_pseudo_likelihood_learns(spark, docs, empty):
    rows = [(i, "the cat sat on the mat " * 30) for i in range(1500)] + [(9000, "mat the on sat cat the " * 30), (9001, None)]
    found = by_id(pseudo_likelihood.score_texts(spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)))
    assert found[5]["per_word"] > -1.0 and found[5]["per_word"] > found[9000]["per_word"] + 0.5
    assert found[9001]["log_likelihood"] == 0 and found[9001]["per_word"] is None
    assert pseudo_likelihood.score_texts(empty).count() == 0
    assert pseudo_likelihood.score_texts(docs, rounds=1).count() == docs.count()


def test_network_gives_probabilities():
    counts = np.random.default_rng(3).zipf(1.5, 3000).clip(1, 10 ** 6)
    network = pseudo_likelihood.WindowNetwork(pseudo_likelihood.WordTree(counts))
    every = np.arange(len(counts))
    context = np.tile([1, 2, 3, 4], (len(every), 1))
    for _ in range(2):
        assert np.exp(network.log_probabilities(context, every)).sum() == pytest.approx(1, abs=1e-4)
        network.learn(context[:500], every[:500])


def test_invented_words_score_below_rare_ones(spark):
    """The words are made up for the test; all end in the same letters."""
    common = [" ".join(f"w{j}ing" for j in range(i % 7, 3000, 7)) for i in range(210)]
    rows = [*enumerate(common), *[(1000 + i, "w1ing w2ing seldoming w3ing w4ing") for i in range(9)], (2000, "w1ing w2ing sledoming w3ing w4ing")]
    found = by_id(pseudo_likelihood.score_texts(spark.createDataFrame(rows, "doc_id bigint, text string"), rounds=1))
    assert found[1000]["log_likelihood"] > found[2000]["log_likelihood"] + 1.5


@pytest.mark.parametrize("most_pieces", [repeats.MOST_PIECES, 1])
@pytest.mark.parametrize("keep_first", [False, True])
def test_repeats_match_brute_force(spark, docs, texts, keep_first, most_pieces, monkeypatch):
    monkeypatch.setattr(repeats, "MOST_PIECES", most_pieces)
    found, seen = by_id(repeats.remove_repeats(docs.repartition(4), keep_first)), Counter()
    data = {i: (t or "").encode() for i, t in sorted(texts.items())}
    total = Counter(b[i:i + 200] for b in data.values() for i in range(len(b) - 199))
    for i, b in data.items():
        gone = np.zeros(len(b), bool)
        for at in range(len(b) - 199):
            if seen[b[at:at + 200]] if keep_first else total[b[at:at + 200]] > 1:
                gone[at:at + 200] = True
            seen[b[at:at + 200]] += 1
        assert bytes(found[i]["kept"]) == np.frombuffer(b, np.uint8)[~gone].tobytes(), i
        assert sum(s["last"] - s["first"] for s in found[i]["spans"]) == gone.sum()


def test_languages(spark, data_root, docs, empty):
    table = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    models = language.train_languages(table)
    held = language.identify(table, models).where(language.held_out(F.col("doc_id")))
    right, rows = held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert rows > 100 and right > 0.97
    word = table.where("lang = 'en'").orderBy("doc_id").first()["text"].split()[3]
    short = [(1, f"{word} 4572244787104698 token=32bb02aa3b580bf8ab +1 (252) 555-8630"), (2, word), (3, "zqxj vkqz xxjw qqzk " * 20)]
    kept = by_id(language.identify(spark.createDataFrame(short, "doc_id bigint, text string"), models))
    assert [kept[i]["accepted"] for i in (1, 2, 3)] == [True, True, False]
    odd = by_id(language.identify(docs, models))
    assert all(odd[i]["lang_pred"] == "und" and not odd[i]["accepted"] for i in (2, 3, 4, 11))
    assert language.identify(empty, models).count() == 0
    nothing = language.identify(docs, language.train_languages(empty))
    assert {r["lang_pred"] for r in nothing.collect()} == {"und"}


def test_character_model_sums_to_one():
    model = language.CharacterModel.train(["abba", "bab", "cab"], np.array([3, 2, 1]))
    ngrams, contexts, _ = language.word_ngrams(["aba", "abb", "abc", "abz", "ab"])
    # The character after "ab" in each word; that of the last is the closing space.
    chance = np.exp(model.log_probabilities(ngrams, contexts))[[2, 6, 10, 14, 18]]
    unseen = chance[3] * (language.ALPHABET - 4)
    assert chance[[0, 1, 2, 4]].sum() + unseen == pytest.approx(1)


def test_main_text(spark):
    """The pages are made up for the test."""
    page = ("<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><header>Site name</header><nav><ul>"
            "<li><a>One</a><li><a>Two</a></ul></nav><article><h1>Head &amp; line</h1><p>First   <b>bold</b>\n text.<p>Second"
            " one, &eacute;t&eacute;.</p></article><section class='comments'><p>I disagree.</p></section>"
            "<form>Sign up<input></form><footer>&copy; All rights.</footer></body></html>")
    rows = [(1, "u", page), (2, None, None), (3, "v", ""), (4, "w", "<nav><a>Home</a></nav>")]
    found = {r["page_id"]: r for r in html_text.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert found[1]["text"] == "Head & line\nFirst bold text.\nSecond one, été." and found[1]["n_chars"] == len(found[1]["text"])
    assert [found[i]["text"] for i in (2, 3, 4)] == ["", "", ""]


def test_head_without_end_tag():
    """The pages are made up for the test."""
    texts = lambda page: [text for _, text, _ in html_text.read_blocks(page)]
    head = "<head><meta charset=utf-8><title>T</title><noscript><img src=x><p>no</p></noscript><style>p {}</style>"
    assert texts(head + "<article><p>First.<p>Second.</article>") == ["First.", "Second."]
    assert texts(head + "\n<a href=x>Link</a> and text") == ["Link and text"]
    assert texts(head + "Plain text<title>U</title>") == ["Plain text"]
    assert texts(head + "</head><body><p>First.") == ["First."]


def test_main_text_of_held_out_pages():
    field = html_text.BlockField.train(html_text.labelled_pages(300))
    right = total = 0
    for page in html_text.labelled_pages(100, seed=77):
        blocks = html_text.read_blocks(page)
        labels = [t.startswith(html_text.MAIN) for _, t, _ in blocks]
        guess = field.decode([(c, t.strip(html_text.MAIN), n) for c, t, n in blocks])
        right, total = right + sum(a == b for a, b in zip(guess, labels)), total + len(labels)
    assert right / total > 0.97


def test_mix(spark, docs, empty):
    rows = [(i, "w " * (1 + i % 37), f"s{i % 4}" if i % 4 else None) for i in range(4000)] + [(5000, None, "s1"), (5001, "", "zero")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = mixing.mix_sources(table).toPandas()
    assert found["target"].groupby(found["source"], dropna=False).first().sum() == pytest.approx(1.5 * found["size"].sum())
    for _, part in found.groupby("source", dropna=False):
        assert abs((part["size"] * part["times"]).sum() - part["target"].iloc[0]) <= 1
        assert part["times"].max() <= 2 and part["size"].sum() == part["source_size"].iloc[0]
    again = mixing.mix_sources(table.repartition(7)).toPandas()
    assert dict(zip(found["doc_id"], found["times"])) == dict(zip(again["doc_id"], again["times"]))
    assert mixing.mix_sources(empty).count() == 0
    assert mixing.mix_sources(docs).count() == docs.count()


def test_few_long_documents_fill_the_budget():
    assert mixing.fit_counts(np.array([60_000, 61_000]), np.array([1, 1]), 90_000).tolist() == [0, 1]
    random = np.random.default_rng(8)
    for _ in range(60):
        lengths = np.unique(random.integers(33_000, 400_000, 5))
        counts = random.integers(1, 3, len(lengths))
        budget = int(random.integers(33_000, (lengths * counts).sum()))
        sums = {0}
        for size, n in zip(lengths.tolist(), counts.tolist()):
            sums = {s + size * k for s in sums for k in range(n + 1)}
        take = mixing.fit_counts(lengths, counts, budget)
        best = max(s for s in sums if s <= budget)
        assert (take <= counts).all() and 0.985 * best <= (take * lengths).sum() <= budget


def test_knapsack_is_exact():
    random = np.random.default_rng(4)
    for _ in range(40):
        lengths, counts = np.unique(random.integers(3, 40, 4)), None
        counts = random.integers(0, 4, len(lengths))
        budget = int(random.integers(0, 120))
        sums = {0}
        for size, n in zip(lengths, counts):
            sums = {s + size * k for s in sums for k in range(n + 1)}
        take = mixing.knapsack(lengths, counts, budget)
        assert (take <= counts).all() and (take * lengths).sum() == max(s for s in sums if s <= budget)


def test_tree_levels_grow_with_the_fingerprints():
    levels = [simhash.tree_levels(n) for n in (0, 1000, 10 ** 6, 10 ** 9, 10 ** 11)]
    assert levels == sorted(levels) and levels[0] == 2 and levels[-1] > 10


def test_short_items(spark, docs):
    texts = ["a one two X four five b", "one, two three four five", "say YES now yes", "no", "two words here two words", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "one two three four five"), (2, "yes"), (3, "two words"), (4, "..."), (5, None)], "item_id bigint, text string")
    found = {(r["doc_id"], r["item_id"], r["first_word"], r["edits"]) for r in decontaminate.leaked_items(rows, items).collect()}
    assert found == {(0, 1, 1, 1), (1, 1, 0, 0), (2, 2, 1, 0), (4, 3, 0, 0)}


def test_formulas_and_buttons_stay_within_their_line():
    page = "<article><p>Take <math><mi>x</mi><mo>=</mo><mn>2</mn></math> and <button>press</button><script>1</script> go on.</p><p>End.</p></article>"
    assert [b[1] for b in html_text.read_blocks(page)] == ["Take x=2 and go on.", "End."]


def test_deep_nesting_takes_linear_time():
    blocks = html_text.read_blocks("<div class=a>" * 60_000 + "text")
    assert [b[1:] for b in blocks] == [("text", 0)] and blocks[0][0] == ("div", ".a")


def test_comment_threads_beside_the_article_go(spark):
    text = "The river runs through the old town and many people walk along it. They come back every year."
    page = f"<body><article><h1>River</h1><p>{text}</p></article><div id=disqus_thread><p>{text}</p></div></body>"
    pages = spark.createDataFrame([(1, "u", page)], "page_id bigint, url string, html string")
    assert html_text.extract_text(pages).first()["text"] == "River\n" + text


def test_a_document_given_twice_keeps_its_first_passage(spark):
    passage = sentence(2, 80)
    rows = [(1, passage + " one"), (1, passage + " one"), (2, "two " + passage)]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r["doc_id"], passage in bytes(r["kept"]).decode()) for r in found) == [(1, True), (1, True), (2, False)]


def test_very_long_addresses(spark):
    # Made up for the test: an address of very many labels, and one that ends a sentence.
    rows = [(1, "a@" + "x." * 20_000), (2, "a@" + "x." * 20_000 + "org"), (3, "Write to ann@mail.example.org.")]
    found = by_id(surrogates.replace_entities(spark.createDataFrame(rows, "doc_id bigint, text string"), "key"))
    assert [found[i]["n_replaced"] for i in (1, 2, 3)] == [0, 1, 1]
    assert found[3]["text"].startswith("Write to ") and found[3]["text"].endswith(".net.") and "ann@" not in found[3]["text"]


def test_short_numbers_never_run_out(spark):
    # All numbers of two digits are taken, so none is free.
    forms = spark.range(100).select(F.lit("phone").alias("kind"), F.lpad(F.col("id").cast("string"), 2, "0").alias("form"), F.lit(False).alias("female"))
    found = surrogates.assign(forms, "key", most_attempts=2).collect()
    assert len({r["drawn"] for r in found}) == 100 and all(r["drawn"] != r["form"] and len(r["drawn"]) == 2 for r in found)


def test_persons_stay_themselves(spark):
    """The persons are made up for the test."""
    rows = [(1, "Herr Hans Schmidt kam. Herr Schmidt ging, Frau Schmidt's Hund blieb."), (2, "Mr Kim Lee met Ms Kim Lee and Dr. Kim Lee."),
            (3, "Prof. Dr. Anna Weber wrote to John Brown; Clara Weber did not."), (4, "Dr. Ada O'Neil, Ms Ada O'Neil"), (5, "The The Apache License"),
            (6, "; ".join(f"Ms {chr(65 + i)}{chr(97 + i)}a Weber" for i in range(20))), (7, "Dr Ab" + "-Bb" * 20_000), (8, "госпожа Ольга Иванова")]
    found = by_id(surrogates.replace_entities(spark.createDataFrame(rows, "doc_id int, text string"), "key"))
    text = {i: r["text"] for i, r in found.items()}
    women, men = ("|".join(surrogates.GIVEN["latin", g]) for g in ("female", "male"))
    hans = re.fullmatch(rf"Herr (?:{men}) (\w+) kam\. Herr (\w+) ging, Frau (\w+)'s Hund blieb\.", text[1])
    assert len(set(hans.groups())) == 1 and hans[1] != "Schmidt"
    assert re.fullmatch(rf"Mr (?:{men}) (\w+) met Ms ({women}) \1 and Dr\. \2 \1\.", text[2])
    weber = re.fullmatch(rf"Prof\. Dr\. ((?:{women})(?:-\w+)*) (\w+) wrote to (?:{men}) (\w+); ((?:{women})(?:-\w+)*) \2 did not\.", text[3])
    assert weber and weber[2] != weber[3] and weber[1] != weber[4] and "Brown" not in text[3]
    assert re.fullmatch(rf"Dr\. ({women}) (\w+), Ms \1 \2", text[4]) and text[5] == rows[4][1]
    family = text[6].split("; ")
    assert len(set(family)) == 20 and {x.split(" ")[2] for x in family} == {weber[2]}
    assert found[7]["n_replaced"] == 1
    assert re.fullmatch(f"госпожа (?:{'|'.join(surrogates.GIVEN['cyrillic', 'female'])}) [А-Яа-я]+", text[8]) and "Иванова" not in text[8]
