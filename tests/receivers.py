"""In-process stand-ins for the receiving web application, used as delivery transports.

Their answers are made up for the tests: no server or port is involved.
"""

from __future__ import annotations

import json


class AcceptingReceiver:
    """Answers every request with success; keys ending in an odd digit are 'updated', others 'created'.

    Keys ending in '7' get 'error', so some rows stay pending.
    """

    def post(self, endpoint: str, body: bytes, request_id: int):
        items = json.loads(body)
        processed = []
        for item in items:
            key = item["sage_id"]
            status = "error" if key.endswith("7") else ("updated" if key[-1:] in "13579" else "created")
            processed.append({"sage_id": key, "status": status})
        imported = sum(p["status"] == "created" for p in processed)
        updated = sum(p["status"] == "updated" for p in processed)
        return 200, json.dumps({"success": True, "data": {"imported": imported, "updated": updated,
                                                          "processed": processed}})


class FailingReceiver:
    """Answers every request with a server error page."""

    def post(self, endpoint: str, body: bytes, request_id: int):
        return 500, "<html><body>Server Error</body></html>"
