import random
import re

from apledger.llm.decontamination import ItemAutomaton, decontaminate


def plain(text, items, window):
    """Hit words and items by comparing every position with every window."""
    lower = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    words, hit, found = split(text), set(), set()
    for item, content in items:
        own = split(content)
        size = min(window, len(own))
        for w in {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else ():
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) == w:
                    hit |= set(range(i, i + size))
                    found |= {item}
    return len(words), len(hit), sorted(found)


def cases(seed, window):
    rng = random.Random(seed)
    word = lambda: rng.choice("a b c d é".split())
    items = [(f"i{n}", " ".join(word() for _ in range(rng.randint(window - 2, 3 * window)))) for n in range(12)]
    items += [("short", "A, b"), ("blank", " - "), ("null", None), ("i0", "c c c d d d")]
    texts = [None, "", "!?", "a", "B c"]
    for _ in range(60):
        own = [word() for _ in range(rng.randint(0, 40))]
        if rng.random() < 0.5:
            own[5:5] = (rng.choice(items)[1] or "").upper().split(" ")
        texts.append("  ".join(own))
    return items, texts


def test_matches_brute_force_on_a_tiny_alphabet(spark):
    for seed, window, block in ((1, 5, 10**6), (2, 3, 10**6), (3, 5, 40)):
        items, texts = cases(seed, window)
        frame = spark.createDataFrame(list(enumerate(texts)), "n_hit long, text string").withColumnRenamed("n_hit", "doc_id")
        benchmark = spark.createDataFrame(items, "item_id string, text string")
        found = decontaminate(frame, benchmark, window=window, block_chars=block).collect()
        for r in found:
            assert (r.n_words, r.n_hit, r["items"]) == plain(texts[r.doc_id], items, window), texts[r.doc_id]


def test_hit_words_leave_the_text_and_clean_texts_stay_as_they_were(spark):
    rows = [(1, "Keep this. ONE two, three four! And this.", "x"), (2, "one two four three", "y"), (3, None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, items string")
    benchmark = spark.createDataFrame([(7, "one two three four")], "item_id long, text string")
    found = {r.doc_id: r for r in decontaminate(frame, benchmark).collect()}
    assert found[1].clean_text == "Keep this. ! And this." and found[1]["items"] == ["7"]
    assert found[2].clean_text == rows[1][1] and found[2].n_hit == 0
    assert found[3].clean_text is None and found[3].n_words == 0
    nothing = decontaminate(frame, benchmark.limit(0)).collect()
    assert [(r.n_hit, r.clean_text) for r in nothing] == [(0, t) for _, t, _ in rows]
    assert decontaminate(frame.limit(0), benchmark).count() == 0


def test_automaton_size_stays_linear():
    words = " ".join(random.Random(0).choice("ab") + str(i % 3) for i in range(3000))
    assert len(ItemAutomaton([("x", words)] * 3).length) <= 2 * 3000 + 1
