"""Column expressions shared by the jobs: match and change predicates,
time-zone-free time arithmetic, text folding and size-checked broadcasts."""
