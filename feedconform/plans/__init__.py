"""Complete jobs over a folder of feed tables, each returning a DataFrame."""
