"""Column-expression builders: value kinds, coercion rules, XML elements, time formats."""
