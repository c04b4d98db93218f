"""JVM-native column expressions that return null on bad input and ignore the session time zone."""
