import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from rowgate.llm.tokens import TokenEncoder

# Made-up texts: contractions, digits, signs, runs of white space, other scripts, special tokens.
ODD = ["a  b c", "a \nb", " a b", "a b ", "a\n b", "\n", "a\n\nb c", "x\n", "a\nb c\nd a\nb", "Σας ΟΔΟΣ x", "x Ünï\nİ don't I'LL 1234 a12b",
       "e é ́ x", "×÷ <|endoftext|> b", "a\x85b c\xa0d", "", None, "a\tb c\r\nd", "x 中文 \U0001F600!! y", "'s 's's it's", "ÀÉ ß ÿ!? d'd"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("most", [700_000, 5])
def test_ids_equal_those_of_whole_texts(name, most):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    encoder = TokenEncoder(path, 7, most)
    for at_once in (1, 3, 200):
        found = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(ODD, at_once)]
        assert found == [plain.encode(t or "", add_special_tokens=False).ids + [7] for t in ODD]
