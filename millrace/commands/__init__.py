"""Entry points. Each takes a session and locations, and can be called by any scheduler.

``millrace.cli`` offers every public function here as a command, with its parameters as options.
"""
