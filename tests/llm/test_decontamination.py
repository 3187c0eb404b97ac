import random
import re

from regforge.llm.decontamination import benchmark_passages, drop_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _words(text):
    return WORD.findall((text or "").translate(LOWER))


def _expected(text, items):
    words, hit, found = _words(text), set(), set()
    for item_id, item in items:
        item = _words(item)
        size = min(13, len(item))
        for k in range(len(item) - size + 1 if item else 0):
            for at in range(len(words) - size + 1):
                if words[at:at + size] == item[k:k + size]:
                    hit.update(range(at, at + size))
                    found.add(item_id)
    return len(words), hit, found


def test_passages_match_brute_force(spark, documents_of):
    random.seed(1)
    prose = lambda n: " ".join(random.choice(["Éa", "the", "of", "Σας", "x1", "İb", "ÀB", "end"]) + str(random.randrange(30))
                               for _ in range(n))
    items = [(1, prose(40)), (2, prose(13)), (3, prose(12)), (4, "Two words"), (5, None), (6, "..."), (7, prose(20))]
    documents = [(0, None), (1, ""), (2, "..."), (3, prose(300)), (4, items[0][1].upper()), (None, items[1][1])]
    for k in range(40):
        item = random.choice(items)[1] or ""
        part = item.split()[random.randrange(3):][:random.randrange(10, 20)]
        documents.append((10 + k, prose(k * 5) + "--" + ",\n".join(part) + "! " + prose(k)))
    documents += [(10, documents[7][1])]  # a repeated id with another text
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_passages(documents_of(documents), benchmark).collect()
    got = sorted((str(r.doc_id), r.n_words, sorted(w for s in r.spans or [] for w in range(s.start, s.end)),
                  sorted(r["items"] or [])) for r in found)
    expected = []
    for doc_id, text in documents:
        n_words, hit, items_found = _expected(text, items)
        expected.append((str(doc_id), n_words, sorted(hit), sorted(items_found)))
    assert got == sorted(expected)


def test_dropping_and_empty_tables(spark, documents_of):
    passage = " ".join(f"w{k}" for k in range(20))
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    rows = documents_of([(1, passage), (2, "clean"), (3, passage + " filler" * 1000), (4, None)])
    kept = drop_contaminated(rows, benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4] and kept.columns == rows.columns
    assert drop_contaminated(rows, benchmark.limit(0)).count() == 4
    assert drop_contaminated(rows.limit(0), benchmark).count() == 0
