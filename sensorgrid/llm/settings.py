"""Production settings shared by the reports and the corpus pipeline."""

import logging
import os
import secrets

from pyspark.sql import SparkSession

from sensorgrid.llm.url_filter import ALLOW, BLOCK

SECRET_CONFIG_KEY = "spark.sensorgrid.pseudonymSecret"
VOCABULARY_CONFIG_KEY = "spark.sensorgrid.vocabulary"

SEQUENCE_LENGTH = 2048
URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}

_FALLBACK_SECRET = secrets.token_hex(32)

_log = logging.getLogger(__name__)


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the secret from the session config, falling back to a random one that lasts for this process only."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not secret:
        _log.warning(
            "%s is not set, so these pseudonyms match those of no other run",
            SECRET_CONFIG_KEY,
        )
    return secret or _FALLBACK_SECRET


def vocabulary(spark: SparkSession) -> str:
    """Return the tokenizer path from the session config, defaulting to the word-level tokenizer in ``TOKENIZER_DIR``."""
    if configured_path := spark.conf.get(VOCABULARY_CONFIG_KEY, None):
        return configured_path
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"Set {VOCABULARY_CONFIG_KEY} to a tokenizer file, or TOKENIZER_DIR to a folder of them"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
