"""Line de-duplication against a scan of all lines in order."""

import random

from cellar.llm.line_dedup import drop_repeated_lines


def made_up_line(rng, words):
    return " ".join(rng.choice("abcdefghijklmnop") + str(rng.randrange(500)) for _ in range(words))


def test_long_lines_keep_their_first_copy_only(spark):
    rng = random.Random(4)
    shared = [made_up_line(rng, rng.randint(10, 60)) for _ in range(12)]
    texts = {k: "\n".join(rng.choice(shared) if rng.random() < 0.4 else made_up_line(rng, rng.randint(10, 30))
                          for _ in range(rng.randint(1, 12))) for k in range(150)}
    found = {r["doc_id"]: r for r in drop_repeated_lines(
        spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)).collect()}
    seen = set()
    for doc_id in sorted(texts):
        lines = texts[doc_id].split("\n")
        kept = []
        for line in lines:
            if line not in seen:
                kept.append(line)
            seen.add(line)
        assert found[doc_id]["text"] == "\n".join(kept)
        assert found[doc_id]["lines_removed"] == len(lines) - len(kept)


def test_runs_of_short_lines_are_found_together(spark):
    rng = random.Random(6)
    passage = [made_up_line(rng, 5 if k == 5 else 3) for k in range(40)]
    rows = [(1, "\n".join(["first one", *passage, "goes on"])), (2, "\n".join(["second one", *passage, "ends"])),
            (3, "\n".join([passage[5], "own words"]))]
    found = {r["doc_id"]: r["text"] for r in drop_repeated_lines(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: rows[0][1], 2: "second one\nends", 3: "own words"}


def test_short_lines_are_found_alone(spark):
    rows = [(1, "Menu\n\nnews of today\n\nRead more"), (2, "Menu\n\nother news\nRead more\n\nMenu\n\nthe end"),
            (3, "Read more\n\n\nMenu\n")]
    found = {r["doc_id"]: (r["text"], r["lines_removed"]) for r in drop_repeated_lines(
        spark.createDataFrame(rows, "doc_id long, text string"), gram_words=1, window_words=1).collect()}
    assert found == {1: (rows[0][1], 0), 2: ("\nother news\n\nthe end", 4), 3: ("", 5)}


def test_code_and_dialogue_stay_whole(spark):
    # Made-up snippets that share short lines, and one notice of the site around them.
    notice = "Please accept all cookies now"
    rows = [(1, f"{notice}\nif a:\n    return x\n}}"), (2, f"while b:\n    return x\n}}\n{notice}"),
            (3, f'"Yes."\n"No."\n{notice}\n\n"Yes."')]
    found = {r["doc_id"]: r["text"] for r in drop_repeated_lines(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: rows[0][1], 2: "while b:\n    return x\n}", 3: '"Yes."\n"No."\n\n"Yes."'}


def test_runs_of_ten_words_are_found_wherever_they_stand(spark):
    rng = random.Random(9)
    rows, runs = [], {}
    for k in range(0, 200, 2):
        run = [made_up_line(rng, rng.randint(1, 4)) for _ in range(10)]
        around = lambda: [made_up_line(rng, rng.randint(1, 9)) for _ in range(rng.randrange(6))]
        before, after = around(), around()
        rows += [(k, "\n".join([*around(), *run, *around()])), (k + 1, "\n\n".join([*before, *run, *after]))]
        runs[k + 1] = set(run)
    found = {r["doc_id"]: r["text"] for r in drop_repeated_lines(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[k] == text for k, text in rows if k % 2 == 0)
    for k, text in rows:
        if k % 2:
            assert [line for line in found[k].split("\n") if line] == [
                line for line in text.split("\n") if line and line not in runs[k]]


def test_odd_rows(spark):
    line = "one two three four five six seven eight nine ten eleven"
    rows = [(1, None, "a"), (2, "", "b"), (3, f"{line}\n{line}\n", "c"), (4, f"  {line} ", "d"), (4, f"  {line} ", "d"),
            (5, "\n" * 3000, None), (None, "short", "e"), (6, (line + "\n") * 3000, "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lines string")
    found = sorted(((r["doc_id"] or 0, r["text"], r["lines"]) for r in drop_repeated_lines(docs).collect()), key=str)
    assert found == sorted([(0, "short", "e"), (1, None, "a"), (2, "", "b"), (3, f"{line}\n", "c"), (4, "", "d"),
                            (4, "", "d"), (5, "\n" * 3000, None), (6, "", "f")], key=str)
    assert drop_repeated_lines(docs.limit(0)).collect() == []
