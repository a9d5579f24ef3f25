import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import make_edge_case_rows, vocabulary


@pytest.fixture(params=["odd", "empty"])
def rows(request):
    return make_edge_case_rows() if request.param == "odd" else []


@pytest.fixture(scope="session")
def library():
    return Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))


@pytest.fixture(scope="session")
def ids_of(library):
    return lambda text: library.encode(text or "", add_special_tokens=False).ids
