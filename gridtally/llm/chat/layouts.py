"""Normalisation of prompts, instructions and message lists with different schemas into a list of turns.

A JSON record's schema fingerprint is the hash of its sorted field paths, such as ``messages[].role``. Each distinct
fingerprint maps to the first declared layout whose required fields it has. The layout defines how to extract turns.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.llm.expressions import text_or_empty
from gridtally.operators.joins import LookupTable

_TURNS_SCHEMA = "array<struct<role: string, text: string>>"

# Matches a token in a Spark variant schema string: a field name, or the start or end of an array or object.
_SCHEMA_TOKEN_PATTERN = r"(?:`(?:[^`]|``)*+`|\w+): |ARRAY<|OBJECT<|>"


@dataclass(frozen=True)
class Turn:
    """A single turn with a fixed role, whose text is the non-empty ``fields`` joined by blank lines.

    The first field is required unless the turn is ``optional``. An optional turn is omitted if its text is empty.
    """

    role: str
    fields: tuple[str, ...]
    optional: bool = False

    def required_paths(self) -> list[str]:
        """Return the field paths a record must have to match this part of the layout."""
        return [] if self.optional else [self.fields[0]]

    def read(self, record: Column) -> Column:
        """Extract this part of the layout from a parsed record as an array of turns."""
        texts = F.array(*(_extract_string(record, path) for path in self.fields))
        turns = F.array(
            _turn_struct(
                F.lit(self.role), F.array_join(F.array_remove(texts, ""), "\n\n")
            )
        )
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class Messages:
    """One turn per element of the array at ``path``. ``roles`` maps source role names to canonical ones."""

    path: str
    role_field: str
    text_field: str
    roles: Mapping[str, str] = field(default_factory=dict)

    def required_paths(self) -> list[str]:
        """Return the field paths a record must have to match this part of the layout."""
        return [f"{self.path}[].{self.role_field}", f"{self.path}[].{self.text_field}"]

    def read(self, record: Column) -> Column:
        """Extract this part of the layout from a parsed record as an array of turns."""

        def to_turn(message: Column) -> Column:
            role = _extract_string(message, self.role_field)
            mapped_roles = (
                F.when(role == source, target) for source, target in self.roles.items()
            )
            return _turn_struct(
                F.coalesce(*mapped_roles, role),
                _extract_string(message, self.text_field),
            )

        return F.transform(
            F.try_variant_get(record, f"$.{self.path}", "array<variant>"), to_turn
        )


Layouts = Mapping[str, Sequence[Turn | Messages]]

_SYSTEM = Turn("system", ("system",), optional=True)

# Field mappings for widely used open chat and instruction formats.
COMMON_LAYOUTS: Layouts = {
    "messages": (_SYSTEM, Messages("messages", "role", "content")),
    "speakers": (
        _SYSTEM,
        Messages(
            "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
        ),
    ),
    "logged_call": (
        Messages("request.messages", "role", "content"),
        Turn("assistant", ("response.content",)),
    ),
    "instruction": (
        _SYSTEM,
        Turn("user", ("instruction", "input")),
        Turn("assistant", ("output",)),
    ),
    "instruction_response": (
        _SYSTEM,
        Turn("user", ("instruction", "context")),
        Turn("assistant", ("response",)),
    ),
    "completion": (
        _SYSTEM,
        Turn("user", ("prompt",)),
        Turn("assistant", ("completion",)),
    ),
    "question": (_SYSTEM, Turn("user", ("question",)), Turn("assistant", ("answer",))),
}


def profile_layouts(records: DataFrame, layouts: Layouts = COMMON_LAYOUTS) -> DataFrame:
    """Return ``paths``, ``layout`` and a count of ``records`` per ``schema_fingerprint`` of the JSON in ``record``.

    A null ``layout`` indicates a schema that has no mapping yet.
    """
    schema_counts = records.groupBy(
        F.schema_of_variant(_parse_record()).alias("shape")
    ).count()
    path_counts = schema_counts.groupBy(
        _field_paths(F.col("shape")).alias("paths")
    ).agg(F.sum("count").alias("records"))
    matches = (
        F.when(
            F.size(
                F.array_except(
                    F.lit([p for part in parts for p in part.required_paths()]), "paths"
                )
            )
            == 0,
            name,
        )
        for name, parts in layouts.items()
    )
    return path_counts.select(
        _schema_fingerprint(F.col("paths")),
        "paths",
        F.coalesce(*matches).alias("layout"),
        "records",
    )


def normalise_turns(records: DataFrame, layouts: Layouts = COMMON_LAYOUTS) -> DataFrame:
    """Add ``layout`` and ``turns`` (``role``, ``text``) columns parsed from the JSON in each ``record``.

    The first matching layout is used. Unmapped fields are ignored, and a null role or text becomes an empty string.
    Both columns are null for records that are null, unparseable or match no layout. Text is not truncated, and rows
    are not filtered or deduplicated. Other columns pass through unchanged, including nulls, unless they share a name
    with an output column. Empty input returns an empty DataFrame. ``records`` is scanned twice.
    """
    layout_lookup = LookupTable(
        profile_layouts(records, layouts).select("schema_fingerprint", "layout"),
        ["schema_fingerprint"],
    )
    fingerprint = _schema_fingerprint(
        _field_paths(F.schema_of_variant(_parse_record()))
    )
    matched = layout_lookup.attach(
        records.select("record", fingerprint, F.struct("*").alias("row")), "left"
    )
    turn_exprs = (
        F.when(
            F.col("layout") == name,
            F.concat(*(part.read(F.col("parsed")) for part in parts)),
        )
        for name, parts in layouts.items()
    )
    row = (
        F.col("row")
        .withField("layout", F.col("layout"))
        .withField("turns", F.coalesce(*turn_exprs).cast(_TURNS_SCHEMA))
    )
    return (
        matched.withColumn("parsed", _parse_record())
        .select(row.alias("row"))
        .select("row.*")
    )


def _parse_record() -> Column:
    return F.try_parse_json(F.col("record").cast("string"))


def _extract_string(value: Column, path: str) -> Column:
    return text_or_empty(F.try_variant_get(value, f"$.{path}", "string"))


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _schema_fingerprint(paths: Column) -> Column:
    return F.md5(F.to_json(paths)).alias("schema_fingerprint")


def _field_paths(schema: Column) -> Column:
    """Return the sorted paths of all fields in a variant schema. ``open`` holds the stack of parent paths."""

    def make_state(parents: Column, current: Column, paths: Column) -> Column:
        return F.struct(
            parents.alias("open"), current.alias("current"), paths.alias("paths")
        )

    def consume_token(acc: Column, token: Column) -> Column:
        parents = acc["open"]
        current = acc["current"]
        paths = acc["paths"]
        path = F.concat_ws(".", F.get(parents, 0), F.left(token, F.length(token) - 2))
        element_path = F.concat_ws("", current, F.lit("[]"))
        return (
            F.when(
                token == ">",
                make_state(F.slice(parents, 2, F.size(parents)), current, paths),
            )
            .when(
                token.endswith("<"),
                make_state(F.array_prepend(parents, current), element_path, paths),
            )
            .otherwise(make_state(parents, path, F.array_append(paths, path)))
        )

    empty_array = F.array().cast("array<string>")
    tokens = F.regexp_extract_all(
        text_or_empty(schema), F.lit(_SCHEMA_TOKEN_PATTERN), 0
    )
    initial_state = make_state(empty_array, F.lit(None).cast("string"), empty_array)
    return F.aggregate(
        tokens, initial_state, consume_token, lambda acc: F.sort_array(acc["paths"])
    )
