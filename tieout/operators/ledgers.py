"""A validated pair of ledgers and the two row layouts that operators use.

*Stacked* rows hold both ledgers in one table, distinguished by `side` and identified by `row_id`.
*Pairs* hold a `line_id` and an `entry_id`, to which either row's columns can be joined side by side.

Only `MATCHING_COLUMNS` affect matching. Operators work on those, and `Ledgers.attach` joins any others by row id.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tieout.config import DEFAULT_CONFIG
from tieout.functions.money import MONEY, common_money_type
from tieout.operators.frames import union_by_name
from tieout.operators.sieve import bloom_prefilter
from tieout.operators.skew import join_lookup
from tieout.scratch import materialize

BANK = "bank"
REGISTER = "register"
ROW_ID = {BANK: "line_id", REGISTER: "entry_id"}
OTHER_SIDE = {BANK: REGISTER, REGISTER: BANK}

ID = "transaction_id"
MATCHING_COLUMNS = ("txn_date", "description", "amount")
REQUIRED_COLUMNS = (ID, *MATCHING_COLUMNS)
SHARED_COLUMNS = (*REQUIRED_COLUMNS, "txn_type")
SIDE_SPECIFIC_COLUMNS = ("balance", "category", "notes")
DETAIL_COLUMNS = (ID, "txn_type", *SIDE_SPECIFIC_COLUMNS)
OPTIONAL_COLUMNS = {
    BANK: {"txn_type": "string", "balance": MONEY},
    REGISTER: {"txn_type": "string", "category": "string", "notes": "string"},
}

# A ledger's custom columns are nested in this struct so that their names never collide with an operator's columns.
EXTRA_COLUMN = "extra"

_SUFFIX = {BANK: "bank", REGISTER: "check"}
_STEMS = {
    "transaction_id": "transaction_id",
    "txn_date": "date",
    "description": "description",
    "amount": "amount",
    "txn_type": "type",
    EXTRA_COLUMN: EXTRA_COLUMN,
}


class MissingColumnError(ValueError):
    """Raised when a ledger is missing a column required for matching."""


class Ledgers:
    """A bank statement and a check register, for any number of scopes (by default, accounts).

    Each needs the scope columns, `REQUIRED_COLUMNS` and an integer row id (`line_id`, `entry_id`)
    that is unique within its scope and increases in file order. Transaction ids may be null or duplicated. Amounts keep
    their decimal places (see `common_money_type`), and unrecognized columns become fields of `EXTRA_COLUMN`.
    """

    def __init__(
        self,
        bank: DataFrame,
        register: DataFrame,
        scope: Sequence[str] = DEFAULT_CONFIG.scope,
    ):
        self.scope = list(scope)
        money_type = common_money_type(
            field.dataType
            for field in (*bank.schema, *register.schema)
            if field.name == "amount"
        )
        self.bank = normalize_ledger_schema(bank, BANK, scope, money_type)
        self.register = normalize_ledger_schema(register, REGISTER, scope, money_type)

    @classmethod
    def from_stacked(cls, df: DataFrame, scope: Sequence[str]) -> Ledgers:
        """Split stacked rows back into two ledgers. Transaction ids are null if the input lacks that column."""
        df = df if ID in df.columns else df.withColumn(ID, F.lit(None))
        return cls(select_side(df, BANK), select_side(df, REGISTER), scope)

    @property
    def spark(self) -> SparkSession:
        return self.bank.sparkSession

    def stacked(self, columns: Sequence[str] = SHARED_COLUMNS) -> DataFrame:
        """Union both ledgers with the given `columns`. A column missing from one ledger is null in its rows."""
        return union_by_name(
            *(
                as_stacked(self._ledger(side), side, self.scope, columns)
                for side in ROW_ID
            )
        )

    def restricted_to(self, scopes: DataFrame) -> Ledgers:
        """Filter both ledgers to the given scopes, applying a Bloom filter before any shuffle."""
        prefiltered = (
            bloom_prefilter(ledger, scopes, self.scope)
            for ledger in (self.bank, self.register)
        )
        return Ledgers(
            *(
                join_lookup(ledger, scopes, self.scope, "semi")
                for ledger in prefiltered
            ),
            self.scope,
        )

    def attach(self, df: DataFrame, *columns: str) -> DataFrame:
        """Join ledger `columns` by row id to stacked rows, or under their paired names to pairs and half pairs.

        Columns already in `df` are skipped, and no unrequested ledger columns are read.
        """
        if "row_id" in df.columns:
            return _fill_from_table(
                df, self.stacked(columns), row_key("row_id", [*self.scope, "side"])
            )
        for side in ROW_ID:
            side_columns = (
                side_column_names(side).get(name, name)
                for name in columns
                if name in self._ledger(side).columns
            )
            if ROW_ID[side] in df.columns and not set(side_columns).issubset(
                df.columns
            ):
                df = _fill_from_table(
                    df, self._paired(side, columns), row_key(ROW_ID[side], self.scope)
                )
        return df

    def with_bank(
        self,
        pairs: DataFrame,
        shared: bool = False,
        columns: Sequence[str] = MATCHING_COLUMNS,
    ) -> DataFrame:
        """Inner join pairs to their bank rows, adding `columns` under their paired names.

        Set `shared` when one row may appear in a very large number of pairs, which requires a skew-aware join.
        """
        return self._joined(pairs, BANK, shared, columns)

    def with_register(
        self,
        pairs: DataFrame,
        shared: bool = True,
        columns: Sequence[str] = MATCHING_COLUMNS,
    ) -> DataFrame:
        """Inner join pairs to their register rows. See `with_bank`."""
        return self._joined(pairs, REGISTER, shared, columns)

    def with_both(
        self, pairs: DataFrame, columns: Sequence[str] = MATCHING_COLUMNS
    ) -> DataFrame:
        """Inner join pairs to both ledgers, assuming that only register rows may appear in many pairs."""
        return self.with_bank(
            self.with_register(pairs, columns=columns), columns=columns
        )

    def locate(
        self, pairs: DataFrame, columns: Sequence[str] = MATCHING_COLUMNS
    ) -> DataFrame:
        """Join pairs without scope columns to both ledgers, like `with_both`. Row ids must be unique across scopes.

        A pair is kept if both its rows exist and share a scope. Bloom filters prune unreferenced rows before the shuffles.
        """
        bank = bloom_prefilter(self._paired(BANK, columns), pairs, ["line_id"])
        keys = row_key("entry_id", self.scope)
        with_bank = materialize(join_lookup(pairs, bank, ["line_id"]))
        return join_lookup(
            with_bank,
            bloom_prefilter(self._paired(REGISTER, columns), with_bank, keys),
            keys,
        )

    def per_bank_row(self, pairs: DataFrame, *columns: str) -> DataFrame:
        """Return every bank row's scope and `line_id` with `columns` from its single pair, or nulls if it is unmatched."""
        keys = row_key("line_id", self.scope)
        joined = self.bank.select(*keys).join(
            pairs.select(*keys, *columns), keys, "left"
        )
        return joined.select(*self.scope, "line_id", *columns)

    def _ledger(self, side: str) -> DataFrame:
        return self.bank if side == BANK else self.register

    def _paired(self, side: str, columns: Sequence[str]) -> DataFrame:
        ledger = self._ledger(side)
        return with_side_column_names(
            ledger.selectExpr(
                *self.scope, ROW_ID[side], *_existing_columns(ledger, columns)
            ),
            side,
        )

    def _joined(
        self, pairs: DataFrame, side: str, shared: bool, columns: Sequence[str]
    ) -> DataFrame:
        ledger = self._paired(side, columns)
        keys = row_key(ROW_ID[side], self.scope)
        return join_lookup(pairs, ledger, keys) if shared else pairs.join(ledger, keys)


def require_columns(df: DataFrame, required: Sequence[str], source_name: str) -> None:
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise MissingColumnError(
            f"{source_name} lacks {', '.join(missing)}; its columns are {', '.join(df.columns)}"
        )


def normalize_ledger_schema(
    ledger: DataFrame, side: str, scope: Sequence[str], money_type: str = MONEY
) -> DataFrame:
    """Cast known columns to their standard types and nest any others in `EXTRA_COLUMN`.

    Missing optional columns are null. Dates given as ISO strings keep their time of day.
    """
    require_columns(
        ledger, [*scope, ROW_ID[side], *REQUIRED_COLUMNS], f"the {side} ledger"
    )
    date_type = ledger.schema["txn_date"].dataType
    types = {
        ROW_ID[side]: "bigint",
        "transaction_id": "string",
        "txn_date": (
            "timestamp_ntz"
            if isinstance(date_type, StringType)
            else date_type.simpleString()
        ),
        "description": "string",
        "amount": money_type,
        **OPTIONAL_COLUMNS[side],
    }
    input_columns = set(ledger.columns)
    cast_exprs = (
        f"CAST({name if name in input_columns else 'NULL'} AS {dtype}) AS {name}"
        for name, dtype in types.items()
    )
    extra_fields = ", ".join(
        f"`{name.replace('`', '``')}`"
        for name in ledger.columns
        if name not in (*scope, *types)
    )
    extra_expr = (
        EXTRA_COLUMN
        if extra_fields == f"`{EXTRA_COLUMN}`"
        else f"struct({extra_fields}) AS {EXTRA_COLUMN}"
    )
    return ledger.selectExpr(
        *scope, *cast_exprs, *([extra_expr] if extra_fields else [])
    )


def as_stacked(
    ledger: DataFrame, side: str, scope: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Convert one ledger to the stacked layout, selecting whichever of `columns` it has."""
    return ledger.selectExpr(
        *scope,
        f"'{side}' AS side",
        f"{ROW_ID[side]} AS row_id",
        *_existing_columns(ledger, columns),
    )


def row_key(row_id: str, scope: Sequence[str]) -> list[str]:
    """Return a row's join key columns. The id goes first because sorting is fastest on a high-cardinality first column."""
    return [row_id, *scope]


def on_side(side: str) -> Column:
    return F.expr(f"side = '{side}'")


def select_side(df: DataFrame, side: str) -> DataFrame:
    """Extract one side's ledger from stacked rows."""
    return (
        df.filter(on_side(side)).drop("side").withColumnRenamed("row_id", ROW_ID[side])
    )


def side_column_names(side: str) -> Mapping[str, str]:
    """Map ledger column names to the side-suffixed names used in pairs."""
    return {name: f"{stem}_{_SUFFIX[side]}" for name, stem in _STEMS.items()}


def pair_column_names(side: str, columns: Iterable[str]) -> Mapping[str, str]:
    """Map the paired names of a side's row id and `columns` to their stacked names."""
    return {
        ROW_ID[side]: "row_id",
        **{side_column_names(side)[name]: name for name in columns},
    }


def with_side_column_names(ledger: DataFrame, side: str) -> DataFrame:
    return ledger.withColumnsRenamed(side_column_names(side))


def as_half_pairs(df: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Convert stacked rows to the pair layout, keeping `side`. The other side's columns are null."""
    names = {
        side: pair_column_names(side, _existing_columns(df, _STEMS)) for side in ROW_ID
    }
    side_exprs = [
        f"if(side = '{side}', {old}, NULL) AS {new}"
        for side in ROW_ID
        for new, old in names[side].items()
    ]
    return df.selectExpr(*scope, "side", *side_exprs)


def members(
    pairs: DataFrame, scope: Sequence[str], columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot pairs or half pairs into stacked rows with the scope, `side`, `row_id` and the requested ledger `columns`."""
    side_structs = [
        F.struct(
            F.lit(side).alias("side"),
            *(
                F.col(new).alias(old)
                for new, old in pair_column_names(side, columns).items()
            ),
        )
        for side in ROW_ID
    ]
    return pairs.select(*scope, F.inline(F.array(*side_structs))).filter(
        "row_id IS NOT NULL"
    )


def exclude_paired_rows(
    df: DataFrame, pairs: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Return the stacked rows that are not in any pair. Rows shared by many pairs are deduplicated before the anti join."""
    paired = members(pairs, scope).distinct()
    return df.join(paired, row_key("row_id", [*scope, "side"]), "anti").selectExpr(
        *df.columns
    )


def _existing_columns(df: DataFrame, columns: Collection[str]) -> list[str]:
    return [name for name in df.columns if name in columns]


def _fill_from_table(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    if missing := [name for name in lookup.columns if name not in df.columns]:
        return join_lookup(df, lookup.select(*keys, *missing), keys, "left").select(
            *df.columns, *missing
        )
    return df
