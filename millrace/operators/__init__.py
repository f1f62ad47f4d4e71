"""Generic, table-agnostic ``DataFrame -> DataFrame`` operators."""
