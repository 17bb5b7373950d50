"""Child tables of timeline frames. By far the largest tables, with hundreds of rows per match."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.operators.flatten import (
    Field,
    ExtractionKind,
    build_document_schema,
    element_column_exprs,
)
from matchlake.operators.merge import first_per_key
from matchlake.silver.fields import typed_field
from matchlake.silver.table import DEDUP_ORDER, SilverTable
from matchlake.sources.lake import Layer


@dataclass(frozen=True)
class FrameChildTable(SilverTable):
    """One row per element of an array or map nested in `frames`, keyed by index or map key.

    Fields of the parent `frames` table, such as the frame timestamp, can also be selected. If
    `types` is set, rows are filtered to those values of the `type` column.
    """

    frames: SilverTable = field(kw_only=True)
    types: tuple[str, ...] = field(default=(), kw_only=True)

    def thinned(self, documents: DataFrame) -> DataFrame:
        """Null out elements not in `types`, reducing data size while preserving array indexes."""
        if not self.types or self.json_column in self.columns:
            return documents
        frames_path, collection_name = self._collection_path.split("[].")

        def nullify_other_types(frame: Column) -> Column:
            pruned = F.transform(
                frame[collection_name], lambda e: F.when(e["type"].isin(*self.types), e)
            )
            return frame.withField(collection_name, pruned)

        pruned_frames = F.transform(f"document.{frames_path}", nullify_other_types)
        return documents.withColumn(
            "document", F.col("document").withField(frames_path, pruned_frames)
        )

    def from_documents(self, documents: DataFrame) -> DataFrame:
        """Return the same rows as `SilverTable.from_documents`, without an element-level sort.

        Data is shuffled at frame level. Duplicate frames with the same ids cannot add a key, so
        the first shuffle keeps only the earliest. That leaves a few versions per frame however
        often a match was fetched, making it safe to partition by match. Later steps reuse that
        partitioning, and output files stay clustered by match. Across the remaining versions,
        ordered oldest first, the first element with each id is kept.
        """
        keys, (_, parent_fields) = self.frames.keys, self._split()
        window = f"(PARTITION BY {', '.join(keys)} ORDER BY {', '.join(DEDUP_ORDER)})"
        return self._elements(
            first_per_key(self._frame_copies(documents), [*keys, "ids"], DEDUP_ORDER)
            .repartition("match_id")
            .selectExpr(
                *keys,
                *(
                    f"first({column.name}) OVER {window} AS {column.name}"
                    for column in parent_fields
                ),
                f"flatten(collect_list(ids) OVER {window}) AS ids_so_far",
                "ids",
                "elements",
            )
        )

    def from_mostly_single(
        self, documents: DataFrame, refetched_keys: DataFrame
    ) -> DataFrame:
        """Like `from_documents`, for cached documents whose duplicate keys are in `refetched_keys`.

        All other matches have a single version, so they skip the shuffle.
        """
        unique_df, refetched_df = (
            documents.join(refetched_keys, "document_key", how)
            for how in ("anti", "semi")
        )
        frames = self._frame_copies(unique_df).withColumn("ids_so_far", F.col("ids"))
        return self._elements(frames).union(self.from_documents(refetched_df))

    def from_layer(self, silver: Layer) -> DataFrame:
        child, parent_fields = self._split()
        if not parent_fields:
            return self._of_types(super().from_layer(silver))
        frames = self.frames.only(*parent_fields).from_layer(silver)
        return child.from_layer(silver).join(frames, list(self.frames.keys))

    @property
    def _collection_path(self) -> str:
        return self.row_path.removesuffix(".*").removesuffix("[]")

    def _frame_copies(self, documents: DataFrame) -> DataFrame:
        """Return every frame, including duplicates, with its `elements` and their `ids`."""
        child, parent_fields = self._split()
        parent = self.frames.only(*parent_fields)
        path = self._collection_path
        id_field, *value_fields = child.fields[len(parent.keys) :]
        collection = typed_field(
            path,
            build_document_schema([id_field, *value_fields], below=path),
            "elements",
        )
        return (
            parent.only(*parent_fields, collection)
            .occurrences(documents)
            .selectExpr(*parent.columns, *DEDUP_ORDER, *_id_and_element_exprs(id_field))
        )

    def _elements(self, frames: DataFrame) -> DataFrame:
        """Explode `elements`, keeping only the first occurrence of each id in `ids_so_far`."""
        child, parent_fields = self._split()
        id_field, *value_fields = child.fields[len(self.frames.keys) :]
        return self._of_types(
            frames.selectExpr(
                "* EXCEPT (elements)", "posexplode(elements) AS (slot, element)"
            )
            .filter(
                "array_position(ids_so_far, ids[slot]) > size(ids_so_far) - size(ids) + slot"
            )
            .selectExpr(
                *self.frames.keys,
                f"ids[slot] AS {id_field.name}",
                *element_column_exprs(value_fields, self.row_path, "element"),
                *(column.name for column in parent_fields),
            )
        )

    def _of_types(self, df: DataFrame) -> DataFrame:
        return df.filter(F.col("type").isin(*self.types)) if self.types else df

    def _split(self) -> tuple[SilverTable, list[Field]]:
        """Return this table without the parent frame's non-key fields, along with those fields."""
        parent_fields = [
            f
            for f in self.fields
            if f in self.frames.fields and f.name not in self.keys
        ]
        return (
            self.only(*(f for f in self.fields if f not in parent_fields)),
            parent_fields,
        )


def _id_and_element_exprs(id_field: Field) -> list[str]:
    if id_field.part is ExtractionKind.POSITION:
        return [
            "transform(elements, (element, index) -> bigint(index)) AS ids",
            "elements",
        ]
    ids_expr = f"transform(map_keys(elements), name -> {id_field.convert.format('name')}) AS ids"
    return [ids_expr, "map_values(elements) AS elements"]
