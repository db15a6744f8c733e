"""Boundaries that two tokenizers share, held against a loop over single tokens."""

import hashlib
import os
from collections import Counter

from riffcat.llm.alignment import BytePairs, Pieces, align_documents

# Made up for the test: odd white space, signs that tokenizers use themselves, scripts and long words.
TEXTS = [None, "", " ", "a", "One two, three. One two!", "One two, three. One two!", "<|endoftext|> <s> </s>", "▁x a▁b", "é ́ ", "😀😀 word\n\n  x", "\x00a", "\t\tx  y   z", "a\n b", "a \n b c",
         "x" * 5_000, "don't \xa0 x", "word " * 3_000, "１２３ ½ 日本語"]


def test_links_equal_a_plain_walk_over_the_tokens(spark, make_docs):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    plain_a, plain_b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    plain_a.encode_special_tokens = True
    data = []
    for kind, path in zip((BytePairs, Pieces), files):
        with open(path, "rb") as f:
            data.append(kind(f.read()).data.to_pylist())

    def walk(text):
        a, b = plain_a.encode(f" {text}", add_special_tokens=False).ids if text else [], plain_b.encode(text) if text else []
        if any(b"".join(d[k] for k in ids) != f" {text}".encode() for d, ids in zip(data, (a, b))):
            return 0, 0, [], ""
        ends, total = {}, 0
        for k, token in enumerate(a):
            total += len(data[0][token])
            ends[total] = k
        links, groups, total, from_a, from_b = [], [], 0, 0, 0
        for k, token in enumerate(b):
            total += len(data[1][token])
            if total in ends:
                links.append((a[ends[total]], token))
                groups.append(",".join(map(str, a[from_a:ends[total] + 1])) + "|" + ",".join(map(str, b[from_b:k + 1])))
                from_a, from_b = ends[total] + 1, k + 1
        return len(a), len(b), links, hashlib.sha256(";".join(groups).encode()).hexdigest()
    walked = [walk(t) if t else (0, 0, [], "") for t in TEXTS]
    count = Counter(link for w in walked for link in w[2])
    most = {}
    for (_, b), n in count.items():
        most[b] = max(n, most.get(b, 0))
    want = [(k, a, b, len(links), len(links), sum(count[x] == most[x[1]] for x in links), sum(count[x] for x in links), sha) for k, (a, b, links, sha) in enumerate(walked)]
    docs = make_docs(TEXTS)
    assert sorted(map(tuple, align_documents(docs, *files).collect())) == want
    assert sum(w[3] for w in want) > 3_000 and align_documents(docs.limit(0), *files).count() == 0
