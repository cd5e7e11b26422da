"""Extract the main text of web pages using composite text density.

Article content has many characters per tag and few links, while navigation has the opposite. Each
element gets a link-adjusted density, and the element with the highest sum of child densities is the
main content block. The minimum density on the path from that block to the body is the threshold for
including other blocks. See Sun, Song and Liao, "DOM Based Content Extraction via Text Density",
2011.

Density cannot distinguish text-heavy adverts or user comments from article text, so elements marked
up as such are scored as links and excluded even when they appear inside the article.
"""

import pyarrow as pa
from pyspark.sql import DataFrame

from blotter.llm.frames import with_kernel_columns
from blotter.llm.kernels.density import extract_main_content


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Replace the `html` column with `text`, the page's main content, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are separated by a blank line. Null, empty and boilerplate-only pages produce an empty
    string. There is no limit on page length or nesting depth, and unclosed tags are closed where a
    browser would close them. On a density tie, the first block is chosen as the main content. Each
    input row produces one output row, including duplicates. An existing `text` column is replaced,
    and all others pass through.
    """

    def extract(column: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [extract_main_content(page or "") for page in column.to_pylist()],
                pa.string(),
            )
        ]

    return with_kernel_columns(pages, html, extract, "text string")
