import collections
import struct

import pyarrow as pa
from tokenizers import Tokenizer

from regforge.llm.packing import WordTokenizer, cut_lengths, pack_documents


def test_cut_lengths_add_up_and_fit():
    for length in range(0, 3 * 4096, 7):
        pieces = cut_lengths(length, 4096)
        assert sum(pieces) == length and all(0 < piece <= 4096 for piece in pieces)


def test_packed_pieces_give_back_every_text(documents_of, tokenizer_file):
    texts = ["Don't stop, can't 42% of É\u0301tudes!", "x<|endoftext|>Y <|ENDOFTEXT|> a|b", None, "", " \n\t",
             "Straße ΟΔΟΣ 日本語 e\u0301 \u00a0 İstanbul 'sa we're's", "word, " * 6000, "a" * 5000]
    rows = [(k, text) for k, text in enumerate(texts * 9)] + [(None, "no id"), (3, "repeated id")]
    packed = pack_documents(documents_of(rows), tokenizer_file).collect()

    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = collections.Counter(
        (doc_id, tuple(tokenizer.encode(text or "", add_special_tokens=False).ids + [2])) for doc_id, text in rows)
    pieces = collections.defaultdict(list)
    for row in packed:
        ids = struct.unpack(f"<{row.length}I", row.ids)
        pieces[row.doc_id, row.doc_tokens].append((row.start, ids))
    for (doc_id, tokens), parts in pieces.items():
        copies = [ids for (i, ids), n in expected.items() for _ in range(n) if i == doc_id and len(ids) == tokens]
        assert sorted(parts) == sorted((at, ids[at:at + len(part)]) for ids in copies
                                       for at, part in _split(ids, parts, len(copies)))
    sequences = collections.defaultdict(list)
    for row in packed:
        sequences[row.sequence_id].append((row.offset, row.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 4096
    assert sum(r.length for r in packed) > 0.97 * 4096 * (len(sequences) - 1)


def _split(ids, parts, copies):
    starts = sorted(start for start, _ in parts)[::copies]
    return [(a, ids[a:b]) for a, b in zip(starts, [*starts[1:], len(ids)])]


def test_packing_an_empty_table(documents_of, tokenizer_file):
    assert pack_documents(documents_of([(1, "a")]).limit(0), tokenizer_file).count() == 0


def test_words_that_come_once_are_not_remembered(tokenizer_file):
    often, once = ["again", "and"], [f"x{chr(97 + k // 26)}{chr(97 + k % 26)}" for k in range(500)]  # made up
    text = " ".join(word for k, new in enumerate(once) for word in (often[k % 2], new))
    tokenizer = WordTokenizer(tokenizer_file)
    ids, _ = tokenizer.encode(pa.array([text]))
    assert ids.tolist() == Tokenizer.from_file(tokenizer_file).encode(text, add_special_tokens=False).ids
    assert len(tokenizer.known) == len(often)
