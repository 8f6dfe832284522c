"""DataFrame transformations and the lightweight fitted objects they use."""
