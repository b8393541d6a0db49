"""The corpus operators on small tables with odd rows: nulls, empty and long texts, copies, clashing columns."""

import random

import pytest
from pyspark.sql import functions as F
from billfold.llm import (
    decontaminate, line_dedup, page_text, personal_data, quality, sharding, simhash, toxicity, winnowing,
)
from billfold.llm.components import connected_components
from billfold.llm.frames import FREE_SHUFFLES, saved

SCHEMA = "doc_id long, text string, row string, _row string, bucket int, line string, fp long, score double"
LINE = "a line of invented words that is long enough to count"
TEXTS = [None, "", "a", f"{LINE}\nshort", f"{LINE}\nshort", f"{LINE}s\nx", f"b\n{LINE}", "word " * 3000, " \n ", "é 🙂\r\n"]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "r", "s", 1, "l", 2, 0.5) for i, t in enumerate(TEXTS)]
    rows += [(None, TEXTS[3], None, None, None, None, None, None), (None, None) + (None,) * 6, rows[3], rows[3]]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_lines_stay_in_one_place(spark, odd, empty):
    out = line_dedup.drop_repeated_lines(odd)
    assert out.columns == [*odd.columns, "dropped_lines"] and out.count() == odd.count()
    texts = {(r.doc_id, r.text) for r in out.collect()}
    assert {(3, f"{LINE}\nshort"), (4, ""), (5, "x"), (6, "b"), (0, None), (None, ""), (None, None)} <= texts
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_short_lines_follow_the_same_rule(spark):
    # Made-up texts: a licence line and a bracket in every document, a heading in a few, one line many times in one document.
    texts = ["\n".join(["All rights reserved.", "", "}", f"text {i}", *(["Summary"] if i < 9 else [])]) for i in range(12)]
    texts.append("\n".join(["la la"] * 20))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert found == {0: texts[0], 12: "la la"} | {i: f"\n}}\ntext {i}" for i in range(1, 12)}


def edits(a: list, b: list) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("size", [9, 10, 17, 30, 66])
def test_near_lines_equal_brute_force(spark, size):
    rng = random.Random(size)
    lines = [rng.choices("abcdefgh", k=size) for _ in range(4)]
    for _ in range(80):
        line = list(rng.choice(lines[:12]))
        for at in rng.sample(range(len(line)), rng.randrange(size // 5 + 1)):
            line[at] = rng.choice("xyz")
        at, run = rng.randrange(len(line)), rng.randrange(3)
        lines.append(rng.choice([line, line[:at] + line[at + run:], line[:at] + ["new"] * run + line[at:]]))
    stay = {
        i for i, a in enumerate(lines)
        if not any(a == b or edits(a, b) < max(min(len(a), len(b)) // 5, 1) for b in lines[:i])
    }
    rows = [(i, " ".join(line)) for i, line in enumerate(lines)]
    out = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id for r in out.where("dropped_lines = 0").collect()} == stay


@pytest.mark.parametrize(("size", "compared"), [(10, 3), (15, 10_000), (40, 3)])
def test_near_lines_shifted_by_edits_anywhere_equal_brute_force(spark, monkeypatch, size, compared):
    monkeypatch.setattr(line_dedup, "COMPARED_LINES", compared)
    rng = random.Random(size)
    passage = [f"p{i}" for i in range(7)]
    first = [f"w{i}" for i in range(size)]
    lines = [first, ["new", *first[:-1]], [*first[1:], "new"]]
    for i in range(60):
        line = list(rng.choice(lines)) if i % 4 else passage + [f"{i}x{j}" for j in range(size - 7)]
        for _ in range(rng.randrange(size // 5 + 1)):
            at = rng.randrange(len(line))
            line[at:at + rng.randrange(2)] = rng.choices("xyz", k=rng.randrange(2))
        lines.append(line)
    stay = {
        i for i, a in enumerate(lines)
        if not any(a == b or edits(a, b) < max(min(len(a), len(b)) // 5, 1) for b in lines[:i])
    }
    rows = [(i, " ".join(line)) for i, line in enumerate(lines)]
    out = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id for r in out.where("dropped_lines = 0").collect()} == stay


def test_near_duplicates(spark, odd, empty):
    found = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(odd).collect()}
    assert {(0, 0), (1, 0), (8, 0), (None, 0), (4, 3), (3, 3), (None, 3)} <= found
    kept = simhash.drop_near_duplicates(odd)
    assert kept.columns == odd.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, c in found})
    assert simhash.near_duplicates(empty).count() == 0 == simhash.drop_near_duplicates(empty).count()


@pytest.mark.parametrize("group", [8192, 3])
def test_close_fingerprints_equal_brute_force(spark, monkeypatch, group):
    monkeypatch.setattr(simhash, "COMPARED_GROUP", group)
    rng = random.Random(5)
    fps = [rng.getrandbits(64) for _ in range(8)]
    for _ in range(60):
        fps.append(rng.choice(fps) ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(1, 7))}))
    fps = sorted({simhash._signed(x) for x in fps})
    root = {x: x for x in fps}
    for a in fps:
        for b in fps:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 4 and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    links = simhash.close_fingerprints(spark.createDataFrame([(x,) for x in fps], "fp long"), 4)
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert {x: found.get(x, x) for x in fps} == root


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 150)}


def test_reworded_questions_are_found(spark, odd, empty):
    # Invented questions and documents.
    asked = "A train leaves Paris with 120 people and Anna counts 35 km before Anna meets 120 more people at noon"
    bench = spark.createDataFrame([(1, asked), (2, None), (3, ""), (4, asked)], "item_id long, text string")
    other = asked.replace("120", "77").replace("Anna", "Omar").replace("35 km", "9 miles").replace("Paris", "Rome")
    mixed = other.replace("77 more", "78 more")
    docs = spark.createDataFrame(
        [(1, f"so it was, said one.\n{other} and on it went"), (2, mixed), (3, asked), (4, "a train leaves"), (5, None)],
        "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_benchmark(docs, bench).collect()}
    assert found == {(1, 1), (1, 4), (3, 1), (3, 4)}
    assert sorted(r.doc_id for r in decontaminate.drop_contaminated(docs, bench).collect()) == [2, 4, 5]
    assert decontaminate.drop_contaminated(odd, bench).count() == odd.count()
    assert decontaminate.drop_contaminated(empty, bench).count() == 0
    assert decontaminate.drop_contaminated(docs, bench.limit(0)).count() == 5


def test_questions_are_found_at_every_place_and_length(spark):
    # Invented questions, each with the words that documents hold in its stead.
    asked = {
        1: ("one by one the old men left their small boats and went up the hill",
            "one by one the new men left their big boats and went up the hill"),
        2: ("add 3 4 5 and 6 7 8 then 9 10 11", "add 13 14 15 and 16 17 18 then 19 20 21"),
        3: ("who wrote that long letter", "who wrote this long letter"),
        4: ("why not", "why not"),
        5: ("42", "42"),
    }
    bench = spark.createDataFrame([(i, q) for i, (q, _) in asked.items()], "item_id long, text string")
    texts = {(i, before): "so " * before + held + " so" * 3 for i, (_, held) in asked.items() for before in range(6)}
    docs = spark.createDataFrame([(10 * i + n, t) for (i, n), t in texts.items()] + [(0, "43 so")], "doc_id long, text string")
    found = {(r.doc_id, r.item_id, r.first_word) for r in decontaminate.find_benchmark(docs, bench).collect()}
    assert found == {(10 * i + n, i, n) for i, n in texts}


def test_shards_are_gapless(odd, empty):
    rows = sharding.shuffle_into_shards(odd, 4, 1, "doc_id", "text").collect()
    slots = sorted((r.shard, r.slot) for r in rows)
    sizes = [sum(s == shard for s, _ in slots) for shard in range(4)]
    assert slots == [(s, i) for s in range(4) for i in range(sizes[s])] and max(sizes) - min(sizes) <= 1
    assert sharding.shuffle_into_shards(empty, 4, 1, "doc_id").count() == 0


def test_fingerprint_drift_of_neighbours(odd, empty):
    rows = winnowing.fingerprint_drift(odd.where("doc_id is not null").dropDuplicates(["doc_id"])).collect()
    texts = [t or "" for t in TEXTS]
    expected = []
    for i, text in enumerate(texts):
        cut = len(text) // 3
        expected.append((i, len(text), winnowing.as_text(winnowing.marks(text[:len(text) - cut] + texts[i - 1][:cut])[0])))
    assert sorted((r.doc_id, r.n_chars, r.edited_fingerprint) for r in rows) == expected
    assert winnowing.fingerprint_drift(odd).count() == odd.count() and winnowing.fingerprint_drift(empty).count() == 0


def test_learnt_scores_take_odd_rows(spark, odd, empty):
    # Made-up training texts: insults mark toxic ones, symbols bad ones.
    good = [("the cat sat on the mat and looked at birds " * 3 + str(i), 1) for i in range(40)]
    bad = [("buy*** now### cheap*** pills### here*** now### " * 3 + str(i), 0) for i in range(40)]
    labelled = spark.createDataFrame(good + bad + [(None, 1), ("x", None)], "text string, label int")
    model = quality.fit(labelled, labelled)
    scores = {r.text: r.quality for r in quality.score(labelled, model).collect()}
    assert min(scores[t] for t, _ in good) > 0.7 > max(scores[t] for t, _ in bad)
    toxic = spark.createDataFrame(
        [(t + " you idiot", 1) for t, _ in good] + [(t, 0) for t, _ in good] + [(None, 1)], "text string, label int")
    insults = toxicity.fit(toxic)
    found = {r.text: r.toxicity for r in toxicity.score(toxic, insults).collect()}
    assert all((found[t] >= 0.5) == t.endswith("idiot") for t in found if t)
    for scored in (quality.score(odd, model), toxicity.score(odd, insults)):
        assert scored.count() == odd.count() and scored.where(F.col(scored.columns[-1]).between(0, 1)).count() == odd.count()
    nothing = labelled.limit(0)
    assert quality.score(odd, quality.fit(nothing, nothing)).count() == odd.count()
    assert toxicity.score(odd, toxicity.fit(nothing)).count() == odd.count()
    assert quality.score(empty, model).count() == toxicity.score(empty, insults).count() == 0


def test_page_text(spark, odd, empty):
    # An invented page.
    page = """<html><head><title>T</title><script>var x="<p>no</p>"</script></head><body><div class="cookie-notice">We use
    cookies, do you agree?</div><nav><ul><li><a href="/">Home</a></ul></nav><div id=main-column><h1>Head&amp;line</h1>
    <p>First   paragraph, with <b>bold</b> text, and more.<br><p>Second one, which is longer, ends here.</div>
    <div class="comments"><p>I disagree, said a reader, and wrote a lot more than that.</p></div>
    <form><p>Subscribe, please.</p></form><footer>&copy; 2026</footer></body></html>"""
    expected = "Head&line\nFirst paragraph, with bold text, and more.\nSecond one, which is longer, ends here."
    assert page_text.main_text(page) == expected
    assert [page_text.main_text(x) for x in ("", "<", "<p", "plain", "<nav>x</nav>")] == ["", "<", "<p", "plain", ""]
    assert page_text.extract_main_text(odd.withColumnRenamed("text", "html")).count() == odd.count()
    assert personal_data.find_personal_data(empty).count() == 0 == winnowing.fingerprints(empty).count()
    assert personal_data.find_personal_data(odd).count() == winnowing.fingerprints(odd).count() == odd.count()


@pytest.mark.parametrize("page", [
    "<div><ul>{menu}</ul></div><div>{text}</div>", "<div>{menu}</div><div>{text}</div>", "{menu}{text}",
])
def test_menus_are_left_out_of_plain_pages(page):
    # Invented pages without an article element or telling names.
    paragraph = "Here is a paragraph, with some words in it, which goes on for a while. " * 6
    menu = "".join(f"<div><a href=/{i}>Menu item {i}</a></div>" for i in range(30))
    text = "<h2>A heading</h2>" + f"<div>{paragraph}</div>" * 5
    expected = "\n".join(["A heading", *[paragraph.strip()] * 5])
    assert page_text.main_text(page.format(menu=menu, text=text)) == expected


def test_questions_with_longer_names_and_equal_values_are_found(spark):
    # Invented questions and documents.
    bench = spark.createDataFrame([
        (1, "How many pens did Tom give to his sister last week?"),
        (2, "A basket holds 3 apples and 5 pears, so how many fruits are there in it?"),
    ], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, "Some words by Anna Bell Carr first. How many pens did Mary Ann give to his sister last week?"),
        (2, "A basket holds 4 apples and 4 pears, so how many fruits are there in it?"),
        (3, "How many pens are there?"),
    ], "doc_id long, text string")
    found = {(r.doc_id, r.item_id, r.first_word) for r in decontaminate.find_benchmark(docs, bench).collect()}
    assert found == {(1, 1, 7), (2, 2, 0)}


def test_a_value_that_becomes_two_is_no_match(spark):
    # An invented question that names one number twice.
    bench = spark.createDataFrame([(1, "Of 7 birds on a wire all 7 fly away, so who stays?")], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, "Of 9 birds on a wire all 9 fly away, so who stays?"), (2, "Of 9 birds on a wire all 8 fly away, so who stays?"),
    ], "doc_id long, text string")
    assert [r.doc_id for r in decontaminate.find_benchmark(docs, bench).collect()] == [1]


def test_all_unlabelled_texts_count(spark, monkeypatch):
    monkeypatch.setattr(quality, "GROUPS", 3)
    texts = ["one two three"] * 30 + ["a b", "x !!! ###", "word " * 50, ""] * 5
    means, share = quality._summary(spark.createDataFrame([(t,) for t in texts], "text string"))
    expected = sum(quality._expand(quality.np.array([quality.features(t)])) for t in texts)[0] / len(texts)
    assert abs(share.sum() - 1) < 1e-9 and abs(share @ means - expected).max() < 1e-9


def test_a_saved_frame_leaves_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files():
        return {path for path in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in path}

    setting, before = spark.conf.get(FREE_SHUFFLES), shuffle_files()
    counted = spark.range(1000).groupBy((F.col("id") % 7).alias("rest")).count()
    kept = [saved(counted), saved(counted)]
    assert not shuffle_files() - before
    assert [frame.count() for frame in kept] == [7, 7]
    assert spark.conf.get(FREE_SHUFFLES) == setting


def test_long_lists_of_numbers_and_names_are_read(spark):
    # Made-up texts: a question behind a list long enough to end an executor if every number took stack.
    numbers = "we drew " + ",".join(str(n) for n in range(50_000))
    names = "we met " + " ".join(["Alice"] * 50_000)
    question = " then how many red apples lie in 7 boxes"
    docs = spark.createDataFrame([(1, numbers + question), (2, names + question)], "doc_id int, text string")
    bench = spark.createDataFrame([(1, "how many red apples lie in 4 boxes")], "item_id int, text string")
    found = {(r.doc_id, r.first_word) for r in decontaminate.find_benchmark(docs, bench).collect()}
    assert found == {(1, 4), (2, 50_003)}
