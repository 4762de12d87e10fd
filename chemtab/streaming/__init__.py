"""Incremental maintenance of the matrix as observations arrive."""

from chemtab.streaming.matrix_updates import (cell_updates, compact_cells, current_cells,
                                              start_cell_stream)

__all__ = ["cell_updates", "compact_cells", "current_cells", "start_cell_stream"]
