"""Benchmark leaks on made-up items and documents."""

from quoteflow.llm import leaks

ITEM = "A farmer called Ada has 12 apples and gives 5 of them to Ben before walking 3 km home with Ada 's dog and the rest."
OTHER = "The quick rivers bend around seven silent hills while nobody in the village counts the passing boats at night."


def items_of(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def test_exact_and_changed_items(spark, docs, folder_of):
    filler = " ".join(f"plain{i} filler words" for i in range(30))
    changed = ITEM.replace("Ada", "Eve").replace("Ben", "Tom").replace("12", "40").replace("5", "7").replace("km", "miles")
    mixed = ITEM.replace("Ada has", "Eve has").replace("12", "5")
    texts = [f"{filler} {ITEM} {filler}", f"{filler}. {changed}", mixed, filler, None, "", ITEM.upper(), OTHER.lower().replace(" ", "\n"), "A farmer called Ada has 12 apples and gives"]
    table = docs(texts)
    folder_of(items_of(spark, [ITEM, OTHER, None, "short one"]), "benchmark")
    found = {(r.doc_id, r.item_id): r for r in leaks.find_leaks(spark, folder_of(table)).collect()}
    assert {(0, 0), (1, 0), (7, 1)} <= set(found) <= {(0, 0), (1, 0), (7, 1)}
    assert found[0, 0].exact and not found[1, 0].exact
    assert found[7, 1].n_windows == found[7, 1].n_item_windows == len(OTHER.split()) - 7


def test_one_changed_mention_of_a_repeated_number(spark, docs):
    """A made-up question that names a number twice, copied with one of the two changed."""
    item = f"{OTHER} Each boat carries 5 crates of apples to the old market by noon. {ITEM.replace('5', '8')} Later on 5 more boats leave the harbour with empty holds."
    copied = item.replace("Later on 5", "Later on 6")
    found = leaks.leaked_items(docs([copied, item]), items_of(spark, [item])).collect()
    assert {r.doc_id: r.exact for r in found} == {0: False, 1: True}
    assert {r.doc_id: r.n_item_windows - r.n_windows for r in found} == {0: 8, 1: 0}


def test_clean_rows_stay(spark, docs):
    table = docs([ITEM, OTHER, None, "other", "other"], ids=[1, None, 3, 4, 4])
    kept = leaks.without_leaks(table, items_of(spark, [ITEM, OTHER]))
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 4] and kept.columns == table.columns
    assert leaks.without_leaks(table, items_of(spark, [])).count() == 5
    assert leaks.leaked_items(docs([]), items_of(spark, [ITEM])).count() == 0


def test_short_items_are_found_word_for_word(spark, docs):
    """Made-up questions too short for a template window, or made of numbers only."""
    items = ["What is the tallest hill in Arda?", "1 2 3 4 5 6 7 8 9 10 11", "Too short", ITEM]
    texts = [f"before. {items[0]} after", "so what is the tallest hill in arda", "what is the tallest tree in Arda?", f"x {items[1]} y", "1 2 3 4 5 6 7 8 9 10 12", "Too short", None, "in Arda?"]

    def words(text):
        return [w.strip("?.").lower() for w in (text or "").split()]

    held = lambda item, text: any(words(text)[i : i + len(words(item))] == words(item) for i in range(len(words(text))))
    expected = {(d, i) for d, text in enumerate(texts) for i, item in enumerate(items) if len(words(item)) >= 4 and held(item, text)}
    found = {(r.doc_id, r.item_id) for r in leaks.leaked_items(docs(texts), items_of(spark, items)).collect()}
    assert found == expected == {(0, 0), (1, 0), (3, 1)}
