"""Graph analyses of links, editors and categories. Nodes and edges stay in DataFrames throughout."""
