"""DataFrame -> DataFrame building blocks: log validation and counts, audience
parsing and blocked pair counting, tokens and words, top-k, sketches, graph
iterations, sessions and models."""
