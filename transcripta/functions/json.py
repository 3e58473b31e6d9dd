"""JSON payload validation and scalar extraction under RFC 8259.

Validity is checked by Spark's own parser with its lenient options off.  Members are
another matter: Spark takes the last of repeated names and re-renders numbers
(``12.50`` becomes ``12.5``), so they are read from the valid payloads by Python's
``json`` module in an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


class _Number(str):
    """A JSON number kept as written."""


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def _first_wins(pairs):
    out = {}
    for key, value in pairs:
        if key not in out:
            out[key] = value
    return out


_JSON_SPACE = " \t\n\r"


def strict_decoder() -> json.JSONDecoder:
    """RFC 8259 decoder: no NaN or Infinity, first of repeated names, numbers as written."""
    return json.JSONDecoder(object_pairs_hook=_first_wins, parse_float=_Number, parse_int=_Number,
                            parse_constant=_reject_constant)


def parse_document(text: str | None, decoder: json.JSONDecoder | None = None):
    """Parse one payload; returns (is_json, top-level value or None).

    Exactly one object or array, with JSON white space allowed around it.
    """
    if text is None:
        return None, None
    if text.strip(_JSON_SPACE)[:1] not in ("{", "["):
        return False, None
    try:
        value = (decoder or strict_decoder()).decode(text)
    except (ValueError, RecursionError):
        return False, None
    return True, value


def scalar_text(value) -> str | None:
    """Text of a JSON scalar: strings unescaped, numbers as written, true/false."""
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, str):
        # A lone surrogate is legal in JSON but not in text; it becomes U+FFFD.
        return str(value).encode("utf-16", "surrogatepass").decode("utf-16", "replace")
    return None


def _member(doc, name):
    if isinstance(doc, dict):
        return scalar_text(doc.get(name))
    return None


def _members(payload: Column, names: list[str]) -> Column:
    """Struct of the top-level scalars ``names`` of valid payloads; NULL payloads give NULLs."""

    @F.pandas_udf(StructType([StructField(name, StringType()) for name in names]))
    def texts_of(texts: pd.Series) -> pd.DataFrame:
        decoder = strict_decoder()
        docs = [parse_document(None if pd.isna(text) else text, decoder)[1] for text in texts]
        return pd.DataFrame({name: pd.Series([_member(doc, name) for doc in docs], dtype=object) for name in names})

    return texts_of(payload)


#: Options of Spark's JSON parser under which it takes nothing that RFC 8259 forbids.
STRICT = {
    "allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "allowComments": "false", "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false", "allowBackslashEscapingAnyCharacter": "false", "allowUnquotedControlChars": "false",
    "maxNestingDepth": str(2**31 - 1), "maxNumLen": str(2**31 - 1), "maxStringLen": str(2**31 - 1),
}


def is_json(payload: Column | str) -> Column:
    """True for a well-formed JSON object or array, False otherwise, NULL for NULL.

    Spark stops reading after the first value, so text that follows it would go
    unseen.  The payload is therefore put inside two documents, once as a member and once as
    an element, each with a last member that must be reached.  Only a single whole
    value fits both: a second value or a stray bracket breaks at least one.  Member names
    may have up to 50,000 characters, a limit of the parser.
    """
    text = F.col(payload) if isinstance(payload, str) else payload
    reached = lambda before, after: F.from_json(
        F.concat(F.lit(before), text, F.lit(after + ',"end":1}')), "struct<end int>", STRICT)["end"].isNotNull()
    whole = text.rlike(r"^[ \t\n\r]*[\[{]") & reached('{"value":', "") & reached('{"value":[', "]")
    return F.when(text.isNotNull(), whole)


def json_fields(payload: Column | str) -> Column:
    """Struct of ``is_json`` plus the ``type`` and ``source`` scalars of a payload.

    ``is_json`` is NULL for a NULL payload.  A member is NULL when missing,
    JSON null, an object or an array, or when the top level is an array; the
    first occurrence of a repeated name counts.
    """
    text = F.col(payload) if isinstance(payload, str) else payload
    found = _members(F.when(is_json(text), text), ["type", "source"])
    return F.struct(is_json(text).alias("is_json"), found["type"].alias("event_type"), found["source"].alias("event_source"))


def json_scalar(payload: Column | str, name: str) -> Column:
    """Text of the top-level member ``name`` when it is a scalar, else NULL.

    Strings are unescaped and numbers kept as written; a missing member, JSON
    null, an object, an array or a malformed payload gives NULL.
    """
    text = F.col(payload) if isinstance(payload, str) else payload
    return _members(F.when(is_json(text), text), [name])[name]


# Ship this module's parser with the UDF, so executors need not have the
# package installed for the vectorized JSON checks to run.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
