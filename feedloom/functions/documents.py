"""Parsing of complete XML documents into a declared shape.

Most documents are parsed with Spark's ``from_xml``. It is designed for fragments, though: it does not support DOCTYPE,
matches names case-insensitively, re-serializes markup nested in text and rejects very deep nesting. Documents that use
these features, or that ``from_xml`` rejects, fall back to Expat, so only those are sent from the JVM to Python.
"""

import re
from xml.parsers import expat
from xml.sax.saxutils import quoteattr

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from feedloom.functions.text import decode_utf8
from feedloom.shipping import register_module_by_value

register_module_by_value(__name__)

# A shape maps each child element to extract to a nested shape or TEXT, and each "_name" key to ATTRIBUTE.
Shape = dict[str, "Shape | str"]
TEXT, ATTRIBUTE = "text", "attribute"

# Matches a CDATA section, including one truncated by the end of the input.
CDATA = r"<!\[CDATA\[.*?(?:\]\]>|\z)"

# Wrapping a document in an envelope makes its root a named field. Other elements go to xs_any and bare text to _VALUE.
_ENVELOPE_TAG = "feedloom-envelope"
_ENVELOPE_EXTRA_FIELDS = (
    "xs_any array<string>, _VALUE array<string>, _corrupt_record string"
)
_XML_DECLARATION = r"(?s)\A\x{FEFF}?+((?:<\?xml\s.*?\?>)?)"
_TAG = re.compile(rb"""<(?:[^>"']++|"[^"]*+"|'[^']*+')*+>""")
_XML_WHITESPACE = " \t\r\n"


def with_parsed_document(bodies: DataFrame, root_tag: str, shape: Shape) -> DataFrame:
    """Parse ``content`` as UTF-8 XML and add a ``document`` struct with the fields ``well_formed`` and ``root``.

    ``root`` is set only if the root element is named ``root_tag``. Child elements are arrays (null if absent), and
    values are trimmed. External entities are never resolved. A document is treated as malformed if it references
    one or exceeds Expat's limit against entity expansion attacks.
    """
    root_type = _shape_to_schema(shape)
    text = decode_utf8("content")
    wrapped_df = bodies.withColumn("document", _wrap_in_envelope(text))
    parsed = F.from_xml(
        "document",
        f"{root_tag} array<{root_type.simpleString()}>, {_ENVELOPE_EXTRA_FIELDS}",
    )
    root_count, other_root_count, text_count = (
        element_count(F.col("document")[name])
        for name in (root_tag, "xs_any", "_VALUE")
    )
    is_valid = (
        F.col("document._corrupt_record").isNull()
        & (root_count + other_root_count == 1)
        & (text_count == 0)
    )
    native_result = F.struct(
        F.lit(True).alias("well_formed"),
        F.get(F.col("document")[root_tag], 0).alias("root"),
    )

    result_type = StructType().add("well_formed", "boolean").add("root", root_type)
    fallback_udf = F.arrow_udf(
        lambda batch: _parse_xml_batch(
            {root_tag: shape}, to_arrow_type(result_type), batch
        ),
        result_type,
    )
    fallback_result = fallback_udf(
        F.when(
            ~is_valid
            | _needs_fallback_parser(
                F.col("content").cast("string"), {root_tag: shape}
            ),
            text,
        )
    )
    return wrapped_df.withColumn("document", _evaluate_once(parsed)).withColumn(
        "document", _evaluate_once(F.coalesce(fallback_result, native_result))
    )


def element_count(elements: Column) -> Column:
    """Return the size of an array of elements, or 0 if the array is null."""
    return F.coalesce(F.array_size(elements), F.lit(0))


def _wrap_in_envelope(text: Column) -> Column:
    """Wrap a document in the envelope element, after any XML declaration.

    The regex only runs on the prefix that may contain a declaration; the remainder is copied as bytes.
    """
    prefix = F.substring(text, 1, F.instr(text, "?>") + 1)
    remainder = F.substr(text.cast("binary"), F.octet_length(prefix) + 1).cast("string")
    return F.concat(
        F.regexp_replace(prefix, _XML_DECLARATION, f"$1<{_ENVELOPE_TAG}>"),
        remainder,
        F.lit(f"</{_ENVELOPE_TAG}>"),
    )


def _evaluate_once(col: Column) -> Column:
    """Wrap an expression in a generator, which blocks predicate pushdown so that it is evaluated only once."""
    return F.explode(F.array(col))


def _shape_to_schema(shape: Shape) -> StructType:
    def to_spark_type(spec: Shape | str):
        if isinstance(spec, dict):
            return ArrayType(_shape_to_schema(spec))
        return ArrayType(StringType()) if spec == TEXT else StringType()

    return StructType(
        [StructField(name, to_spark_type(spec)) for name, spec in shape.items()]
    )


def _flatten_shape(shape: Shape) -> Shape:
    """Return the elements of a shape at every nesting level, excluding attributes."""
    elements = {name: spec for name, spec in shape.items() if spec != ATTRIBUTE}
    for spec in shape.values():
        elements |= _flatten_shape(spec) if isinstance(spec, dict) else {}
    return elements


def _needs_fallback_parser(text: Column, shape: Shape) -> Column:
    elements = _flatten_shape(shape)
    names = "|".join(elements)
    text_names = "|".join(name for name, spec in elements.items() if spec == TEXT)
    # The first lookahead is a cheap prefilter that skips lowercase tags.
    case_prefilter = "|".join(
        ["[a-z]*+[A-Z]", *(name.lower() for name in elements if not name.islower())]
    )
    case_mismatch = rf"(?={case_prefilter})(?!{names})(?i:{names})[\s/>]"
    markup_in_text = rf"(?:{text_names})[\s>](?:[^<]++|{CDATA})*+<(?!/)"
    # Match these tags and the two noncharacters that XML forbids in a single pass.
    return text.rlike(
        rf"(?s)[<\uFFFE-\uFFFF](?:(?<!<)|(?!/)(?:!DOCTYPE|{case_mismatch}|{markup_in_text}))"
    )


def _parse_xml_batch(
    shape: Shape, result_type: pa.DataType, texts: pa.Array
) -> pa.Array:
    return pa.array(
        [
            None if text is None else _parse_xml(shape, text)
            for text in texts.to_pylist()
        ],
        result_type,
    )


def _parse_xml(shape: Shape, text: str) -> dict:
    try:
        parsed = _ExpatReader(shape, text.encode()).read()
    except expat.ExpatError:
        return {"well_formed": False}
    return {
        "well_formed": True,
        "root": next((roots[0] for roots in parsed.values()), None),
    }


class _ExpatReader:
    """Extracts the elements of a shape from Expat events. Markup nested in text is copied verbatim from the source."""

    def __init__(self, shape: Shape, source: bytes):
        self._source, self._found = source, {}
        # Stack of open elements as (shape, output dict) pairs. The shape is None for ignored elements.
        self._open = [(shape, self._found)]
        self._pieces, self._is_self_closed = None, False
        self._parser = expat.ParserCreate("utf-8")

    def read(self) -> dict:
        parser = self._parser
        parser.buffer_text = True
        parser.StartElementHandler, parser.EndElementHandler = self._start, self._end
        parser.CharacterDataHandler = self._text
        parser.ExternalEntityRefHandler = parser.SkippedEntityHandler = self._refuse
        # A NUL byte would make Expat detect the encoding as UTF-16.
        if b"\0" in self._source:
            self._refuse()
        parser.Parse(self._source, True)
        return self._found

    def _start(self, name: str, attributes: dict[str, str]) -> None:
        parent_shape, target = self._open[-1]
        shape = parent_shape.get(name) if isinstance(parent_shape, dict) else None
        if self._pieces is not None:
            attribute_text = "".join(
                f" {key}={quoteattr(value)}" for key, value in attributes.items()
            )
            self._pieces.append(self._spelled(f"<{name}{attribute_text}>"))
            self._is_self_closed = self._pieces[-1].endswith("/>")
        elif shape == TEXT:
            self._pieces = []
        elif isinstance(shape, dict):
            element = {
                f"_{key}": value.strip(_XML_WHITESPACE)
                for key, value in attributes.items()
            }
            target.setdefault(name, []).append(element)
            target = element
        self._open.append((shape, target))

    def _end(self, name: str) -> None:
        shape, target = self._open.pop()
        if shape == TEXT:
            target.setdefault(name, []).append(
                "".join(self._pieces).strip(_XML_WHITESPACE)
            )
            self._pieces = None
        elif self._pieces is not None and not self._is_self_closed:
            self._pieces.append(self._spelled(f"</{name}>"))
        self._is_self_closed = False

    def _text(self, text: str) -> None:
        if self._pieces is not None:
            self._pieces.append(text)

    def _spelled(self, fallback_tag: str) -> str:
        """Return the current tag verbatim from the source, or ``fallback_tag`` if it comes from an expanded entity."""
        match = _TAG.match(self._source, self._parser.CurrentByteIndex)
        return match[0].decode() if match else fallback_tag

    def _refuse(self, *_) -> None:
        raise expat.ExpatError
