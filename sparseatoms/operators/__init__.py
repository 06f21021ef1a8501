"""DataFrame transformations for vector and matrix algebra and text parsing.

The operators share four schemas:

    lines    file_name, byte_offset, line      text lines, keyed by file and start offset
    rows     row_id, vals                      a dense matrix, one array per row
    cells    row_id, col_id, value             a coordinate (COO) matrix; missing cells are 0
    vectors  <by columns>, idx, value          one vector per `by` key; missing entries are 0

Column names, including those in `by`, must be plain SQL identifiers.
"""
