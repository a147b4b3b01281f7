"""Column -> Column building blocks. All run inside the JVM under whole-stage codegen."""
