"""Ready-made queries over a folder of shop data.

Each public function here takes a session and the folder (see ``orderflow.sources.shop``) and
returns a DataFrame. Jobs write to ``target`` if it is given, else to a new folder in scratch space.
"""
