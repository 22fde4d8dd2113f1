"""Column expressions shared by every operator. All of them run inside the JVM
(whole-stage code generation) except the long-text fallback of the cleaning
rules and the term-bucket hash, which are Arrow-batched pandas UDFs."""
