"""Normalize chat records with different layouts to a common array of turns, using built-in Spark expressions.

A record's *fingerprint* is a hash of its nested field paths, such as ``messages[].role``. The fingerprint
selects a ``ChatLayout``, which declares the fields that hold roles and text. Paths not referenced by any
layout, such as ids and other metadata, are excluded from the fingerprint.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from hashlib import md5
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.expressions import let
from tallymill.llm.rows import merge_columns, text_or_empty
from tallymill.operators.columns import evaluate_once, unique_column_name

TURNS_TYPE = "array<struct<role: string, text: string>>"

# By default, the JSON parser rejects strings longer than 20 million characters.
_ANY_LENGTH = {"maxStringLen": str(2**31 - 1)}

# Capture an entire object key, or just the enclosing quotes of any other string.
_CONTENT = r'(?:[^"\\]++|\\.)*+'
_KEY_OR_TEXT = rf'("{_CONTENT}"\s*+:)|("){_CONTENT}("?)'

# Any JSON up to this size fits within the 128 MB variant limit.
MAX_SKELETON_BYTES = 16 * 1024 * 1024


@dataclass(frozen=True)
class TurnSpec:
    """A fixed-role turn that joins the texts at ``paths`` with a blank line. Omitted if none are present."""

    role: str
    paths: tuple[str, ...]

    def turns(self, record: Column, present_paths: Column) -> Column:
        def build_turn(texts: Column) -> Column:
            message = turn(
                F.lit(self.role), F.array_join(F.array_remove(texts, ""), "\n\n")
            )
            return F.when(
                F.exists(texts, lambda text: text.isNotNull()), F.array(message)
            )

        texts = [
            F.when(F.array_contains(present_paths, path), _get_json_text(record, path))
            for path in self.paths
        ]
        return let(F.array(*texts), build_turn)


@dataclass(frozen=True)
class MessageListSpec:
    """An array of messages. Each takes its text from the first path present in ``texts``; ``roles`` maps role names."""

    path: str
    role: str
    texts: tuple[str, ...]
    roles: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> tuple[str, ...]:
        return tuple(f"{self.path}[].{subpath}" for subpath in (self.role, *self.texts))

    def turns(self, record: Column, present_paths: Column) -> Column:
        def normalize_role(speaker: Column) -> Column:
            return F.coalesce(
                *[F.when(speaker == name, role) for name, role in self.roles.items()],
                speaker,
                F.lit(""),
            )

        def parse_message(message: Column) -> Column:
            path_checks = [
                F.array_contains(present_paths, path) for path in self.paths[1:]
            ]
            texts = [
                F.when(has_path, _get_json_text(message, path))
                for has_path, path in zip(path_checks, self.texts)
            ]
            return turn(
                let(_get_json_text(message, self.role), normalize_role),
                F.coalesce(*texts, F.lit("")),
            )

        return F.transform(_get_json_array(record, self.path), parse_message)


@dataclass(frozen=True)
class ChatLayout:
    """A chat record schema, with ``parts`` in turn order. All paths are required unless listed in ``optional``."""

    name: str
    parts: tuple[TurnSpec | MessageListSpec, ...]
    optional: tuple[str, ...] = ("system",)

    @property
    def paths(self) -> set[str]:
        return {path for part in self.parts for path in part.paths}

    def fingerprints(self) -> Iterator[str]:
        optional = sorted(self.paths.intersection(self.optional))
        for count in range(len(optional) + 1):
            for absent in combinations(optional, count):
                yield md5(
                    "\n".join(sorted(self.paths.difference(absent))).encode(),
                    usedforsecurity=False,
                ).hexdigest()


_SYSTEM = TurnSpec("system", ("system",))
LAYOUTS = (
    ChatLayout(
        "messages",
        (_SYSTEM, MessageListSpec("messages", "role", ("content[].text", "content"))),
        optional=("system", "messages[].content", "messages[].content[].text"),
    ),
    ChatLayout(
        "speakers",
        (
            _SYSTEM,
            MessageListSpec(
                "conversations",
                "from",
                ("value",),
                {"human": "user", "gpt": "assistant"},
            ),
        ),
    ),
    ChatLayout(
        "parts",
        (
            _SYSTEM,
            MessageListSpec(
                "contents", "role", ("parts[].text",), {"model": "assistant"}
            ),
        ),
    ),
    ChatLayout(
        "instruction",
        (
            _SYSTEM,
            TurnSpec("user", ("instruction", "input")),
            TurnSpec("assistant", ("output",)),
        ),
        optional=("system", "input"),
    ),
    ChatLayout(
        "instruction_response",
        (
            _SYSTEM,
            TurnSpec("user", ("instruction", "context")),
            TurnSpec("assistant", ("response",)),
        ),
        optional=("system", "context"),
    ),
    ChatLayout(
        "prompt",
        (
            _SYSTEM,
            TurnSpec("user", ("prompt",)),
            TurnSpec("assistant", ("completion",)),
        ),
    ),
    ChatLayout(
        "prompt_response",
        (_SYSTEM, TurnSpec("user", ("prompt",)), TurnSpec("assistant", ("response",))),
    ),
    ChatLayout(
        "question",
        (_SYSTEM, TurnSpec("user", ("question",)), TurnSpec("assistant", ("answer",))),
    ),
)


def normalize_turns(
    records: DataFrame, column: str = "record", layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Add ``fingerprint``, ``layout`` and ``turns`` columns for records stored as JSON strings or structs.

    Null fields are treated as missing. Records that are null, are invalid JSON or match no layout are kept,
    with a null layout and null turns. If several layouts match, the first is used. A message's missing role or
    text defaults to an empty string. Existing columns with the same names are overwritten, duplicate rows are
    preserved, and empty input produces no rows. No shuffle is required.

    Text length is limited only by Spark's maximum string size. If a record cannot be parsed and exceeds
    ``MAX_SKELETON_BYTES`` even with its string values emptied (over half a million turns), the job fails to
    avoid silent data loss.
    """
    known_paths = sorted(set().union(*(layout.paths for layout in layouts)))
    depth = max(1 + path.count(".") + path.count("[]") for path in known_paths)
    json_col, paths_col, hash_col = (
        unique_column_name(stem, records) for stem in ("record", "paths", "fingerprint")
    )
    is_string = records.select(column).dtypes[0][1] in ("string", "void")
    df = evaluate_once(
        records.withColumn(
            json_col, F.col(column).cast("string") if is_string else F.to_json(column)
        ),
        json_col,
    )
    present_paths = F.sort_array(
        F.array_intersect(
            field_paths(_to_structure_variant(F.col(json_col)), depth),
            F.lit(known_paths),
        )
    )
    df = evaluate_once(df.withColumn(paths_col, present_paths), paths_col).withColumn(
        hash_col, F.md5(F.array_join(paths_col, "\n"))
    )

    def extract_turns(layout: ChatLayout) -> Column:
        parts = [part.turns(F.col(json_col), F.col(paths_col)) for part in layout.parts]
        return F.concat(
            *[F.coalesce(turns, F.array().cast(TURNS_TYPE)) for turns in parts]
        )

    layout_conditions = [
        (F.col(hash_col).isin(*layout.fingerprints()), layout) for layout in layouts
    ]
    layout_name = F.coalesce(
        *[F.when(is_match, layout.name) for is_match, layout in layout_conditions]
    )
    turns = F.coalesce(
        *[
            F.when(is_match, extract_turns(layout))
            for is_match, layout in layout_conditions
        ]
    )
    return df.select(
        merge_columns(
            records, fingerprint=F.col(hash_col), layout=layout_name, turns=turns
        )
    )


def group_turns_by_conversation(df: DataFrame) -> DataFrame:
    """Aggregate turn rows (conv_id, turn, role, text) into one row per conversation (conv_id, turns).

    A null role or text becomes an empty string. Null turn numbers sort last, ties are broken by role and text,
    and duplicate rows are kept as separate turns. Rows with a null id are grouped into one conversation. Each
    conversation is a single training example, so it must fit in one row.
    """
    sortable_turn = F.struct(
        F.col("turn").isNull(),
        "turn",
        turn(text_or_empty("role"), text_or_empty()).alias("said"),
    )
    return df.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(sortable_turn)).said.alias("turns")
    )


def field_paths(record: Column, depth: int) -> Column:
    """Return the distinct paths of a variant's non-null values, traversing breadth-first down to ``depth``."""

    def make_node(path: Column, value: Column) -> Column:
        return F.struct(path.alias("path"), value.alias("value"))

    def expand_node(parent: Column) -> Column:
        fields = F.map_entries(
            F.try_variant_get(parent.value, "$", "map<string, variant>")
        )
        elements = F.try_variant_get(parent.value, "$", "array<variant>")
        return F.coalesce(
            F.transform(
                fields,
                lambda entry: make_node(
                    F.concat_ws(".", parent.path, entry.key), entry.value
                ),
            ),
            F.transform(
                elements,
                lambda element: make_node(
                    F.concat_ws("", parent.path, F.lit("[]")), element
                ),
            ),
            F.array(parent),
        )

    root = F.array(make_node(F.lit(None).cast("string"), record))
    leaves = F.aggregate(
        F.lit(list(range(depth))),
        root,
        lambda nodes, _: F.flatten(F.transform(nodes, expand_node)),
    )
    return F.array_distinct(
        F.filter(
            leaves, lambda leaf: leaf.path.isNotNull() & ~F.is_variant_null(leaf.value)
        ).path
    )


def turn(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _to_structure_variant(json: Column) -> Column:
    """Parse a record as a variant, emptying string values so they do not count toward the variant size limit."""

    def parse_variant(stripped_json: Column) -> Column:
        size_error = F.raise_error(
            f"A record has over {MAX_SKELETON_BYTES} bytes besides its texts, and is unreadable."
        )
        is_oversized = F.octet_length(stripped_json) > MAX_SKELETON_BYTES
        return F.coalesce(
            F.from_json(stripped_json, "variant"), F.when(is_oversized, size_error)
        )

    return let(F.regexp_replace(json, _KEY_OR_TEXT, "$1$2$3"), parse_variant)


def _get_json_value(json: Column, path: str, kind: str) -> Column:
    """Parse only the value at ``path`` in a JSON object, as the Spark SQL type ``kind``."""
    names = path.split(".")
    schema = reduce(
        lambda inner, name: f"struct<`{name}`: {inner}>", reversed(names), kind
    )
    return reduce(
        lambda value, name: value[name], names, F.from_json(json, schema, _ANY_LENGTH)
    )


def _get_json_array(json: Column, path: str) -> Column:
    """Return the elements of the array at ``path`` as JSON strings."""
    return _get_json_value(json, path, "array<string>")


def _get_json_text(json: Column, path: str) -> Column:
    """Return the text at ``path``. If the path traverses an array, concatenate the text of its elements."""
    array_path, array_marker, subpath = path.partition("[].")
    if not array_marker:
        return _get_json_value(json, path, "string")
    return F.array_join(
        F.transform(
            _get_json_array(json, array_path),
            lambda item: _get_json_text(item, subpath),
        ),
        "",
    )
