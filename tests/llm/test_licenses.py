import random

from orderlake.llm.licenses import PHRASES, TEMPLATES, SuffixAutomaton, licence_scan_job, scan_licences
from orderlake.llm.words import split_words


def rows_of(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_automaton_knows_exactly_the_runs_of_its_sequences():
    rng = random.Random(3)
    for _ in range(60):
        texts = [[b"%d" % rng.randrange(3) for _ in range(rng.randrange(1, 9))] for _ in range(3)]
        automaton = SuffixAutomaton(texts)
        for _ in range(40):
            run = [b"%d" % rng.randrange(3) for _ in range(rng.randrange(1, 6))]
            state = 0
            for word in run:
                state = automaton.step[state].get(word) if state is not None else None
            places = {(n, e) for n, t in enumerate(texts) for e in range(len(run), len(t) + 1)
                      if t[e - len(run):e] == run}
            assert (set(automaton.places[state]) if state is not None else set()) == places


def test_phrases_match_a_plain_search(spark):
    rng = random.Random(5)
    vocabulary = [w for p, _ in PHRASES for w in p.split()] + ["the", "of", "Ünder", "x9"]
    texts = [" ".join(rng.choice(vocabulary) for _ in range(rng.randrange(0, 60))) for _ in range(200)]
    got = rows_of(scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    for i, text in enumerate(texts):
        words = [w.decode() for w in split_words(text.encode())]
        places = [(s, label) for phrase, label in PHRASES for s in range(len(words))
                  if words[s:s + len(phrase.split())] == phrase.split()]
        assert got[i]["n_words"] == len(words)
        assert got[i]["n_base"] == len(places)
        assert got[i]["first_word"] == min((s for s, _ in places), default=None)
        assert got[i]["last_word"] == max((s for s, _ in places), default=None)
        assert got[i]["base_labels"] == sorted({label for _, label in places})


def test_notices_with_changed_words_are_found_and_prose_is_not(spark):
    isc = next(t for t, label in TEMPLATES if label == "isc")
    changed = isc.replace("software", "firmware").replace("hereby", "herewith")
    docs = [(1, f"Some words first. {changed} And more."), (2, None), (3, ""), (4, "!!! ..."),
            (5, "Permission to use the garden is free of charge."), (6, isc), (6, isc),
            (7, "word " * 50_000 + isc)]
    df = spark.createDataFrame([(*d, "made up") for d in docs], "doc_id long, text string, label string")
    found = scan_licences(df).collect()
    assert len(found) == len(docs)
    got = {r["doc_id"]: r for r in found}
    assert got[1]["labels"] == ["isc"] and 0.5 < got[1]["score"] < 1 and got[1]["base_labels"] == []
    assert got[6]["score"] == 1.0 and got[7]["spans"][0]["first_word"] == 50_000
    for i in (2, 3, 4, 5):
        assert got[i]["labels"] == [] and got[i]["n_base"] == 0 and got[i]["first_word"] is None


def test_every_template_alone_gives_its_own_label_only(spark):
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(TEMPLATES)], "doc_id long, text string")
    got = {r["doc_id"]: r["labels"] for r in scan_licences(docs).collect()}
    assert got == {i: [label] for i, (_, label) in enumerate(TEMPLATES)}


def test_empty_table_and_job(spark, data_root):
    assert scan_licences(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    tables = f"{data_root}/sf0.001"
    job = licence_scan_job(spark, tables)
    assert job.count() == spark.read.parquet(f"{tables}/documents.parquet").count()
    assert {r[0] for r in job.select("base_labels").distinct().collect()} >= {"", "apache"}
