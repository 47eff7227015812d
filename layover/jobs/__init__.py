"""Path-based job entry points. Each public function is also a subcommand of ``python -m layover``.

A job writes its outputs and returns its result as a lazy DataFrame, which is only evaluated if used.
"""
