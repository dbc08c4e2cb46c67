"""Column expressions shared by the jobs."""

from ridgeline.functions.hashing import seeded_hash, seeded_unit
from ridgeline.functions.parse import lenient_double, lenient_int, truncate_to_long
from ridgeline.functions.student_t import student_t_p_value, two_sided_p

__all__ = ["seeded_hash", "seeded_unit", "lenient_double", "lenient_int",
           "truncate_to_long", "student_t_p_value", "two_sided_p"]
