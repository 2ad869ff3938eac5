from payladder.cli import main

main()
