"""Feature and label definitions, implemented as DataFrame transformations.

Parameters named ``lines`` expect invoice lines from ``operators.cleaning.prepare_lines``.
"""
