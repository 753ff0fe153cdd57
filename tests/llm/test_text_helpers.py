import base64
import json
import os

import numpy as np
from tokenizers import Tokenizer

from rowgate.llm.line_chunks import line_chunks
from rowgate.llm.near_duplicates import band_keys, shingles, signature
from rowgate.llm.packing import pack_lengths
from rowgate.llm.passages import chunk_ends
from rowgate.llm.secret_scan import secret_spans
from rowgate.llm.tokens import TokenEncoder

# Made-up texts with odd white space, marks, contractions and special-token strings.
ODD_TEXTS = ["", " ", "a  b\n\n c", "it's we'll 'S ''re", "a\x85b\xa0c \x1cd", "ΑΣ İx é ́", "<|endoftext|> a", "x " * 50, None,
             "One two.\nThree four, five! 123 4½ _a"]


def test_token_ids_equal_the_tokenizers_own():
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        plain = Tokenizer.from_file(path)
        plain.encode_special_tokens = True
        for most in (700_000, 3):
            got = [np.frombuffer(ids, "<u4").tolist() for ids in TokenEncoder(path, 7, most).encode(ODD_TEXTS * 2, at_once=3)]
            assert got == [plain.encode(t or "", add_special_tokens=False).ids + [7] for t in ODD_TEXTS * 2]


def test_packing_fills_windows_without_gaps():
    random = np.random.default_rng(1)
    for lengths in (random.integers(1, 2049, 3000), random.integers(1, 40, 500), np.array([2048]), np.array([1])):
        sequence, offset = pack_lengths(lengths, 2048)
        for k in np.unique(sequence):
            own = np.flatnonzero(sequence == k)
            own = own[np.argsort(offset[own])]
            assert (offset[own] == np.cumsum(lengths[own]) - lengths[own]).all()
            assert lengths[own].sum() <= 2048
        assert len(np.unique(sequence)) <= lengths.sum() / 2048 * 1.03 + 1


def test_shingle_sets_match_word_tuples():
    text = "The cat\tsat. the CAT sat. The cat\x0bÉ"
    words = ["the", "cat", "sat.", "the", "cat", "sat.", "the", "cat", "É"]
    for width in (1, 2, 3, 9):
        assert len(shingles(text, width)) == len({tuple(words[k:k + width]) for k in range(len(words) - width + 1)})
    assert len(shingles("one", 2)) == 1 and len(shingles(None, 2)) == len(shingles(" \n", 2)) == 0
    assert (shingles("a b", 5) == shingles("A  b", 5)).all()


def test_signatures_estimate_similarity():
    random = np.random.default_rng(2)
    hashes = random.integers(0, 2 ** 63, 1200).astype(np.uint64)
    one, other = (signature(np.sort(h), 960) for h in (hashes[:1000], hashes[200:]))
    assert abs((one == other).mean() - 800 / 1200) < 0.06
    assert len(set(band_keys(one, 240).tolist())) == 240


def test_chunk_borders_survive_insertions():
    random = np.random.default_rng(3)
    text = random.integers(97, 123, 5000).astype(np.uint8)
    ends = set(chunk_ends(text))
    moved = {e - 7 for e in chunk_ends(np.concatenate([text[:1000], text[:7], text[1000:]])) if e > 1100}
    assert len(moved & ends) > 0.9 * len([e for e in ends if e > 1100])

    lines = [f"line {k}" for k in range(200)]
    before = {h for h, _, _ in line_chunks("\n".join(lines))}
    after = {h for h, _, _ in line_chunks("\n".join(["new"] + lines))}
    assert len(before & after) >= len(before) - 2


def test_secrets_are_confirmed_by_structure():
    # Made-up credentials: a key of the right structure with meaningless numbers, and broken copies.
    def element(tag, content):
        return bytes([tag, 0x82]) + len(content).to_bytes(2, "big") + content

    number = element(2, b"\x01" * 40)
    key = element(0x30, b"\x02\x01\x00" + number * 8)
    good, broken = (base64.b64encode(k).decode() for k in (key, key[:-3] + b"abcdef"))
    header, plain = (base64.urlsafe_b64encode(json.dumps(h).encode()).decode().rstrip("=") for h in ({"alg": "none"}, {"a": 1}))
    assert [k for _, k, _ in secret_spans(f"é {good} x")] == ["private_key"]
    assert secret_spans(f"é {good} x")[0][::2] == (2, 2 + len(good))
    assert secret_spans(f"{broken} {plain}.e30.xyz") == []
    assert [k for _, k, _ in secret_spans(f"{header}.e30.xyz")] == ["signed_token"]
    assert [k for _, k, _ in secret_spans("Password = 'abcdefgh' token: short AKIA0123456789AB " + "0a" * 16)] == ["assign", "access", "hex"]


def test_private_keys_end_where_their_lengths_say():
    # Made-up keys of the right structure with meaningless bytes: P-256 and Ed25519, RSA-like, OpenSSH.
    def element(tag, content):
        length = len(content)
        return bytes([tag]) + (bytes([length]) if length < 128 else b"\x81" + bytes([length]) if length < 256
                               else b"\x82" + length.to_bytes(2, "big")) + content

    def string(content):
        return len(content).to_bytes(4, "big") + content

    version = element(2, b"\0")
    p256 = element(0x30, version + element(0x30, element(6, b"\x2a" * 7) + element(6, b"\x2a" * 8)) + element(4, b"\x07" * 109))
    ed25519 = element(0x30, version + element(0x30, element(6, b"\x2b\x65\x70")) + element(4, element(4, b"\x07" * 32)))
    rsa = element(0x30, version + element(2, b"\x07" * 61) * 8)
    openssh = b"openssh-key-v1\0" + string(b"none") * 2 + string(b"") + b"\0\0\0\1" + string(b"\x07" * 51) + string(b"\x07" * 136)
    assert len(p256) == 138 and len(ed25519) == 48
    for key in (p256, ed25519, rsa, openssh):
        written = base64.b64encode(key).decode()
        wrapped = [written[k:k + 64] for k in range(0, len(written), 64)]
        for body in (written, *(end.join(wrapped) for end in ("\n", "\r\n", "\\n", "\n    "))):
            for before, after in (("key: ", "\nother: x"), ("KEY=", "\nNEXT=1"), ("", "\nPlain text"), ("-\\n", "\\n-----END"),
                                  ("A" * 64 + "\n", "\n" + "A" * 64), ("'", "'")):
                spans = [s for s in secret_spans(before + body + after) if s[1] == "private_key"]
                assert spans == [(len(before), "private_key", len(before + body))]
