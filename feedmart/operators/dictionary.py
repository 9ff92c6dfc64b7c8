"""Product dictionaries: which feed column feeds which output column, and as what type.

A product is data, not code: an ordered list of fields ``(position, source, type,
target)``. The dictionaries live in the ``product_fields`` table, one row per output
column, with positions starting at 8 after the seven header columns.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from feedmart.functions.convert import TARGET_TYPES

# Output table names of the six products, and the short names a caller may use instead.
PRODUCT_ALIASES = {
    "population": "ACXIOM_POPTN_DTL",
    "household_purchases": "ACXIOM_HSHLD_PURCHS_DTL",
    "household_interests": "ACXIOM_HSHLD_INT_DTL",
    "household_percentages": "ACXIOM_HSHLD_PCT_DTL",
    "age": "ACXIOM_AGE_DTL",
    "individual": "ACXIOM_INDIV_DTL",
}
POPULATION, PURCHASES, INTERESTS, PERCENTAGES, AGE, INDIVIDUAL = PRODUCT_ALIASES.values()

# Number of header columns that precede the payload of every product.
HEADER_WIDTH = 7


@dataclass(frozen=True)
class Field:
    position: int
    source: str
    type: str
    target: str


@dataclass(frozen=True)
class Product:
    table: str
    fields: tuple[Field, ...]

    @property
    def key_column(self) -> str:
        return f"{self.table}_KEY"

    @property
    def width(self) -> int:
        return HEADER_WIDTH + len(self.fields)

    @property
    def sources(self) -> tuple[str, ...]:
        """Distinct source columns, in order of first use."""
        return tuple(dict.fromkeys(f.source for f in self.fields))

    def fields_of_type(self, target_type: str) -> tuple[Field, ...]:
        return tuple(f for f in self.fields if f.type == target_type)

    def field(self, target: str) -> Field:
        for f in self.fields:
            if f.target == target:
                return f
        raise KeyError(f"{self.table} has no column {target!r}")

    def override(self, target: str, source: str | None = None, type: str | None = None) -> "Product":
        """A copy with one field's source and/or type replaced, e.g. ZIP kept as text."""
        if type is not None and type not in TARGET_TYPES:
            raise ValueError(f"Unknown target type {type!r}; valid: {', '.join(TARGET_TYPES)}")
        old = self.field(target)
        new = replace(old, source=source or old.source, type=type or old.type)
        return replace(self, fields=tuple(new if f is old else f for f in self.fields))


class Dictionary:
    """All products of a dictionary table, looked up by table name or short name."""

    def __init__(self, products: dict[str, Product]):
        self.products = products

    @classmethod
    def from_rows(cls, rows) -> "Dictionary":
        grouped: dict[str, dict[int, Field]] = {}
        for r in rows:
            grouped.setdefault(r["product_table"], {})[r["position"]] = Field(
                position=int(r["position"]),
                source=r["source_column"],
                type=r["target_type"].strip().lower().replace(" ", ""),
                target=r["target_column"],
            )
        products = {
            table: Product(table, tuple(by_pos[p] for p in sorted(by_pos)))
            for table, by_pos in grouped.items()
        }
        return cls(products)

    @classmethod
    def from_table(cls, product_fields: DataFrame) -> "Dictionary":
        """Load the dictionary table; it describes columns, so it is small by nature."""
        cols = ["product_table", "position", "source_column", "target_type", "target_column"]
        return cls.from_rows(product_fields.select(*cols).dropDuplicates().collect())

    @property
    def names(self) -> tuple[str, ...]:
        return tuple(self.products)

    def get(self, name: str) -> Product:
        table = PRODUCT_ALIASES.get(name, name)
        try:
            return self.products[table]
        except KeyError:
            valid = ", ".join(sorted(self.products))
            raise ValueError(f"Unknown product {name!r}; valid products: {valid}") from None

    def __iter__(self):
        return iter(self.products.values())
