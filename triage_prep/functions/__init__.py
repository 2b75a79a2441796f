"""JVM-native column expressions for text formatting, parsing and deterministic randomness."""
