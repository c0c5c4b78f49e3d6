import pytest
import tiktoken

from weighbridge.llm.bpe import ByteBpe


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    """Return the path to a sample corpus of 1,000 documents."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tokenizer() -> ByteBpe:
    return ByteBpe.from_file()


@pytest.fixture(scope="session")
def expected_ids(tokenizer):
    """Return a reference encoder that uses tiktoken with the same vocabulary."""
    encoding = tiktoken.Encoding(
        "own",
        pat_str=tokenizer.pattern,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")
