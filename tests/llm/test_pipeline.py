import struct

from tokenizers import Tokenizer

import corpus_pipeline
from regforge.llm import queries


def test_pipeline_packs_clean_documents_once(spark, small_dir, tokenizer_file):
    documents = queries.read_table(spark, small_dir, "documents")
    docs, kept = documents, [documents.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir)
        assert docs.schema == documents.schema
        kept.append(docs.count())
    assert kept == sorted(kept, reverse=True) and kept[-1] > 0.5 * kept[0]

    pieces = {}
    for row in corpus_pipeline.run(spark, small_dir).collect():
        assert len(row.ids) == 4 * row.length
        pieces.setdefault(row.doc_id, {})[row.start] = struct.unpack(f"<{row.length}I", row.ids)
    packed = {doc_id: [k for start in sorted(parts) for k in parts[start]] for doc_id, parts in pieces.items()}
    tokenizer = Tokenizer.from_file(tokenizer_file)
    assert packed == {row.doc_id: tokenizer.encode(row.text or "", add_special_tokens=False).ids + [2]
                      for row in docs.collect()}
