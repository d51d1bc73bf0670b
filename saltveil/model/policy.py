"""Masking policies that define which raw columns are published and how they are transformed."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, fields, replace
from typing import Any, NamedTuple

from saltveil.errors import PolicyError

SALT = "salt"
KEEP, HASH, LENGTH = TREATMENTS = ("keep", "hash", "length")


def hash_name(column: str) -> str:
    return f"{column}_hash"


def length_name(column: str) -> str:
    return f"{column}_len"


class OutputColumn(NamedTuple):
    """The explicit definition of a published column.

    Attributes:
        entity: For a hash, the column used to look up the salt, overriding the policy's entity. If that
            entity is null or has no salt, the hash is null and the row is retained.
        shared: For a hash used as a join key, a label common to all tables that join on it. Publishing
            validates that an entity has the same hash wherever the label is used.
    """

    name: str
    treatment: str
    column: str
    entity: str | None = None
    shared: str | None = None


@dataclass(frozen=True)
class Policy:
    """A column allow-list for one table. Unlisted columns are dropped.

    Attributes:
        keep: Columns published unchanged.
        hash: Identifiers published as ``<column>_hash``, salted per entity.
        length: Free-text columns published as ``<column>_len``.
        entity: The column used to look up each row's salt.
        one_row_per_entity: Declares that ``entity`` is unique, so hot key detection can be skipped.
        required: Published columns that must never be null.
        named: Additional columns with explicit output names.
        salts: The salt store name, if it differs from ``entity``. Tables that identify the same people as
            ``customer_id`` and ``buyer_id`` share one store to get the same hashes.
        cluster_by: Published columns used to range-partition the files, so that filters can skip files.
    """

    keep: Sequence[str] = ()
    hash: Sequence[str] = ()
    length: Sequence[str] = ()
    entity: str | None = None
    one_row_per_entity: bool = False
    required: Sequence[str] = ()
    named: Sequence[OutputColumn] = ()
    salts: str | None = None
    cluster_by: Sequence[str] = ()

    def __post_init__(self) -> None:
        for setting in ("keep", "hash", "length", "required", "cluster_by"):
            columns = getattr(self, setting)
            if isinstance(columns, str):
                raise PolicyError(f"'{setting}' takes a list of column names")
            object.__setattr__(self, setting, tuple(columns))
        try:
            named = tuple(
                (
                    OutputColumn(**output)
                    if isinstance(output, Mapping)
                    else OutputColumn(*output)
                )
                for output in self.named
            )
        except TypeError:
            raise PolicyError(
                f"'named' takes a list of columns with: {', '.join(OutputColumn._fields)}"
            ) from None
        object.__setattr__(self, "named", named)
        self._validate()

    def _validate(self) -> None:
        """Validate the policy. Name conflicts are checked case-insensitively, matching Spark's column resolution."""
        if not self.outputs:
            raise PolicyError("the policy publishes no column")
        if self.hashes and not self.entity:
            raise PolicyError("hashing needs an entity column to choose the salt")
        if any("*" in column for column in self.inputs):
            raise PolicyError("a wildcard would publish columns that are added later")
        if SALT in _folded([*self.inputs, *self.outputs]):
            raise PolicyError("the salt must never be published")
        if any(output.treatment not in TREATMENTS for output in self.named):
            raise PolicyError(f"a treatment is one of: {', '.join(TREATMENTS)}")
        # An id may be published alongside its pseudonym only if a shared hash explicitly names it as its entity.
        masked_outputs = [output for output in self.columns if output.treatment != KEEP]
        protected_columns = [
            output.column
            for output in masked_outputs
            if not (output.shared and output.column == output.entity)
        ]
        conflicts = set(_folded(output.column for output in self.treated(KEEP))) & set(
            _folded(protected_columns)
        )
        if conflicts:
            raise PolicyError(
                f"columns are both kept and masked: {', '.join(sorted(conflicts))}"
            )
        duplicates = [
            name for name, count in Counter(_folded(self.outputs)).items() if count > 1
        ]
        if duplicates:
            raise PolicyError(
                f"columns would be published twice: {', '.join(sorted(duplicates))}"
            )
        unpublished = {*self.required, *self.cluster_by} - set(self.outputs)
        if unpublished:
            raise PolicyError(
                f"columns are required but not published: {', '.join(sorted(unpublished))}"
            )

    @classmethod
    def from_dict(cls, settings: Mapping[str, Any]) -> "Policy":
        """Build a policy from parsed JSON. Unknown settings raise an error so typos are not silently ignored."""
        unknown = set(settings) - {setting.name for setting in fields(cls)}
        if unknown:
            raise PolicyError(f"unknown policy settings: {', '.join(sorted(unknown))}")
        return cls(**settings)

    @property
    def columns(self) -> list[OutputColumn]:
        """The columns of the masked table, in order."""
        return [
            *[OutputColumn(column, KEEP, column) for column in self.keep],
            *[OutputColumn(hash_name(column), HASH, column) for column in self.hash],
            *[
                OutputColumn(length_name(column), LENGTH, column)
                for column in self.length
            ],
            *self.named,
        ]

    def treated(self, treatment: str) -> list[OutputColumn]:
        return [output for output in self.columns if output.treatment == treatment]

    @property
    def hashes(self) -> list[OutputColumn]:
        """The hashed columns, with ``entity`` defaulting to the policy's entity."""
        return [
            output._replace(entity=output.entity or self.entity)
            for output in self.treated(HASH)
        ]

    @property
    def entities(self) -> list[str]:
        """The raw columns used to look up salts, starting with the policy's entity."""
        return (
            list(
                dict.fromkeys([self.entity, *[output.entity for output in self.hashes]])
            )
            if self.hashes
            else []
        )

    @property
    def store(self) -> str | None:
        """The name of the salt store, which is also the name of its id column."""
        return self.salts or self.entity

    @property
    def inputs(self) -> list[str]:
        """The raw columns that the policy reads."""
        return list(
            dict.fromkeys([*[output.column for output in self.columns], *self.entities])
        )

    @property
    def outputs(self) -> list[str]:
        return [output.name for output in self.columns]

    def shown_as(self, column: str | None) -> str | None:
        """Return the output name of a raw column if it is published unmasked, otherwise None."""
        return next(
            (output.name for output in self.treated(KEEP) if output.column == column),
            None,
        )

    def also_keeping(self, *columns: str) -> "Policy":
        return replace(self, keep=(*self.keep, *columns))

    def missing_from(self, columns: Iterable[str]) -> list[str]:
        """Return the policy's input columns that are missing from ``columns``, sorted."""
        return sorted(set(self.inputs) - set(columns))


def _folded(columns: Iterable[str]) -> list[str]:
    return [column.lower() for column in columns]
