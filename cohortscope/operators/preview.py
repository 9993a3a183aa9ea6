"""Table previews and pagination. `order_by` must name a unique, non-null column."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.functions.expressions import column, alias_columns

PREVIEW_ROWS = 200
PAGE_SIZE = 10


def preview_head(df: DataFrame, order_by: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first `n` rows, sorted by `order_by`.

    A scalar subquery finds the cutoff key by reading only the sort column. The main scan can
    then skip every row group that starts after the cutoff.
    """
    key = column(order_by)
    cutoff_key = df.select(key).orderBy(key).limit(n).agg(F.max(key)).scalar()
    return df.filter(key <= cutoff_key).orderBy(key).limit(n)


def pagination_columns(index: Column, page_size: int) -> dict[str, Column]:
    """Convert a 0-based row index to a 0-based `page` and a 1-based `position` on that page."""
    if page_size < 1:
        raise ValueError(f"a page holds at least one row, not {page_size}")
    return {"page": (index / page_size).cast("int"), "position": index % page_size + 1}


def preview_pages(
    df: DataFrame, order_by: str, n: int = PREVIEW_ROWS, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the preview with each row's 0-based `page` and 1-based `position` on that page.

    Input columns named `page` or `position` are prefixed with `source_`.
    """
    # The unpartitioned window runs after the limit, so it processes at most `n` rows.
    page_cols = pagination_columns(
        F.row_number().over(Window.orderBy(column(order_by))) - 1, page_size
    )
    source_cols = (
        column(name).alias(f"source_{name}" if name in page_cols else name)
        for name in df.columns
    )
    return preview_head(df, order_by, n).select(*alias_columns(page_cols), *source_cols)


def preview_page(
    df: DataFrame,
    order_by: str,
    page: int,
    n: int = PREVIEW_ROWS,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return one page of the preview, or an empty DataFrame if `page` is past the end."""
    if page < 0:
        raise ValueError(f"pages count from 0, not {page}")
    return preview_pages(df, order_by, n, page_size).filter(F.col("page") == page)
