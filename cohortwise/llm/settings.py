"""Production settings shared by the corpus queries and the corpus pipeline."""

import os

# Holdout folds, given as (remainder, number of folds).
LANGUAGE_MODEL_FOLD = (0, 10)
QUALITY_FOLD = (2, 4)

# Vectors whose id is a multiple of this value are used as queries.
QUERY_ID_STEP = 100

# Maximum number of positions a word may shift in an edited quotation.
QUOTATION_SLOP = 2

# Each rule is a host plus a path prefix; the longest matching rule wins.
URL_RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)

# Weights assigned to the sources in sorted order, the mixture size relative to the corpus, and the
# maximum number of epochs per source.
MIXTURE = {"weights": (3, 1, 2), "budget": 1.5, "max_epochs": 2}

TOKENIZER_FILENAME = "byte_bpe_50k.json"


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path in ``tokenizer_dir`` (default: $TOKENIZER_DIR)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILENAME}"
        )
    return os.path.join(tokenizer_dir, TOKENIZER_FILENAME)
