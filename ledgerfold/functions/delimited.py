"""Column expressions for encoding and parsing the delimited records used by bulk loaders."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    expr,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    startswith,
    substr,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
)

from ledgerfold.functions.identifiers import quoted
from ledgerfold.functions.periods import parse_iso_date
from ledgerfold.functions.text import contains_any

_TYPES_WITHOUT_TEXT_FORM = (ArrayType, BinaryType, MapType, StructType)


@dataclass(frozen=True)
class Dialect:
    """Delimiter, quoting and null settings for a delimited format.

    A string equal to ``null_token`` is read back as null unless ``quote_null_token`` is set.
    """

    delimiter: str = ","
    null_token: str = r"\N"
    quote: str = '"'
    escape: str = '"'
    quote_null_token: bool = False

    def __post_init__(self) -> None:
        for name in ("delimiter", "quote", "escape"):
            character = getattr(self, name)
            if len(character) != 1 or character in "\r\n":
                raise ValueError(
                    f"The {name} is one character, not a line break: {character!r}"
                )
        if self.delimiter == self.quote:
            raise ValueError("The delimiter and the quote must differ")
        if set(self.null_token) & set(self.special_characters):
            raise ValueError(
                f"The null token {self.null_token!r} could not be written bare"
            )

    @property
    def special_characters(self) -> str:
        """The characters that require a field to be quoted."""
        return self.delimiter + self.quote + "\r\n"


DEFAULT_DIALECT = Dialect()


def needs_quotes(text: Column, dialect: Dialect = DEFAULT_DIALECT) -> Column:
    """Check whether ``text`` must be written as a quoted field."""
    has_special = contains_any(text, dialect.special_characters)
    return (
        has_special | (text == dialect.null_token)
        if dialect.quote_null_token
        else has_special
    )


def encode_record(schema: StructType, dialect: Dialect = DEFAULT_DIALECT) -> Column:
    """Serialize the columns of ``schema`` as one delimited record with no trailing newline.

    Values are quoted only when necessary, and only embedded quotes are escaped. Nothing is trimmed.
    """
    quote = lit(dialect.quote)
    null_token = lit(dialect.null_token)
    escaped_quote = lit(dialect.escape + dialect.quote)
    skip_numeric_quoting = not set(
        dialect.special_characters + dialect.null_token
    ) & set("0123456789+-.")

    def encode_field(field: StructField) -> Column:
        if isinstance(field.dataType, _TYPES_WITHOUT_TEXT_FORM):
            raise TypeError(
                f"Column {field.name} has no delimited form; turn it into text first"
            )
        if isinstance(field.dataType, NullType):
            return null_token
        text = expr(f"CAST({quoted(field.name)} AS STRING)")
        is_number_or_date = isinstance(
            field.dataType, IntegralType | DecimalType | DateType
        )
        if is_number_or_date and skip_numeric_quoting:
            return coalesce(text, null_token)
        quoted_text = concat(quote, replace(text, quote, escaped_quote), quote)
        return coalesce(
            when(needs_quotes(text, dialect), quoted_text), text, null_token
        )

    return concat_ws(dialect.delimiter, *map(encode_field, schema.fields))


def split_record(
    record: Column, field_count: int, dialect: Dialect = DEFAULT_DIALECT
) -> Column:
    """Split a record into raw fields, preserving quotes.

    Return null unless the record has exactly ``field_count`` fields, each either unquoted or
    fully quoted.
    """
    delimiter, quote, escape = map(
        _escape_regex, (dialect.delimiter, dialect.quote, dialect.escape)
    )
    # Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
    unquoted_field = f"[^{_escape_regex(dialect.special_characters)}]*+"
    quoted_field = (
        f"{quote}(?:[^{quote}{escape}]++|{escape}{quote}|[^{quote}])*+{quote}"
    )
    field = f"(?>{quoted_field}|{unquoted_field})"
    is_well_formed = record.rlike(
        rf"\A{field}(?:{delimiter}{field}){{{field_count - 1}}}\z"
    )
    terminated = concat(record, lit(dialect.delimiter))
    return when(
        is_well_formed, regexp_extract_all(terminated, lit(f"({field}){delimiter}"), 1)
    )


def decode_field(field: Column, dialect: Dialect = DEFAULT_DIALECT) -> Column:
    """Unquote and unescape a raw field. An unquoted null token decodes to null."""
    quote = lit(dialect.quote)
    inner_text = substr(field, lit(2), length(field) - 2)
    unescaped = replace(inner_text, lit(dialect.escape + dialect.quote), quote)
    raw_or_null = nullif(field, lit(dialect.null_token))
    return coalesce(when(startswith(field, quote), unescaped), raw_or_null)


def strict_cast(text: Column, data_type: DataType) -> Column:
    """Cast ``text`` to ``data_type``; null unless it matches that type's strict format.

    A regular cast would also accept padding, plus signs, exponents and partial dates, and would
    round off extra decimal places.
    """
    match data_type:
        case StringType():
            return text
        case DateType():
            return parse_iso_date(text)
        case LongType():
            pattern = "[0-9]{1,18}"
        case DecimalType(precision=precision, scale=scale) if 0 < scale < precision:
            pattern = rf"-?[0-9]{{1,{precision - scale}}}(\.[0-9]{{1,{scale}}})?"
        case _:
            raise TypeError(
                f"Records hold text, counts, amounts and days, not {data_type}"
            )
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type.simpleString()))


def _escape_regex(text: str) -> str:
    """Escape ``text`` for use in a Java regex, including inside a character class."""
    return "".join(rf"\x{{{ord(character):x}}}" for character in text)
