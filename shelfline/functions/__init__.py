"""Column expressions for calendar periods, tokenization, identifiers, JSON binding and the Avro wire format."""
