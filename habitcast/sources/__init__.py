"""Reading and writing tables: flat tables, wide-column cell tables and result sinks."""
