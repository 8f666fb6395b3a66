"""Deterministic identifiers."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

# The RFC 4122 URL namespace, used when no namespace is given.
DEFAULT_NAMESPACE = "6ba7b810-9dad-11d1-80b4-00c04fd430c8"


def uuid5(name: Column, namespace: str = DEFAULT_NAMESPACE) -> Column:
    """RFC 4122 version-5 UUID of ``name`` (UTF-8) in ``namespace``, as lower-case text.

    SHA-1 of the namespace bytes followed by the name, the first 16 bytes kept,
    with the version nibble set to 5 and the variant bits to 10.
    """
    ns_hex = uuid.UUID(namespace).hex
    digest = F.sha1(F.concat(F.unhex(F.lit(ns_hex)), F.encode(name, "UTF-8")))
    variant = F.translate(F.substring(digest, 17, 1), "0123456789abcdef", "89ab89ab89ab89ab")
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.concat(F.lit("5"), F.substring(digest, 14, 3)),
        F.concat(variant, F.substring(digest, 18, 3)),
        F.substring(digest, 21, 12),
    )
