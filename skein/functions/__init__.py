"""Column-level building blocks: tokenizers, stop words, payload parsing, vectors and time labels."""
